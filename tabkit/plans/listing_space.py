"""Listings in standardised feature space: principal components and exact nearest neighbours.

Rows are the analysis table's listings complete on size, price and area,
one per listing id, standardised by mean and sample deviation.

Nearest neighbours are exact without comparing all pairs; see
:mod:`tabkit.operators.nearest`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.operators.linear import complete
from tabkit.operators.nearest import nearest_neighbours
from tabkit.operators.rows import keep_first
from tabkit.plans.listing_stats import IMPUTATION_FEATURES, column_scales, impute_by_model, principal_components, standardise
from tabkit.plans.listings import CLEAN_COLUMNS, clean

SPACE_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds", "price", "square_meters"]
GIVEN_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("listing_id", "neighbourhood")]


def space_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing id, complete on the space columns (largest price, then smallest other values)."""
    rows = clean(spark, folder).where(complete(SPACE_COLUMNS)).select("listing_id", *SPACE_COLUMNS)
    order = [F.col("price").desc()] + [F.col(c).asc() for c in SPACE_COLUMNS if c != "price"]
    return keep_first(rows, ["listing_id"], order)


def listings_standardized_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Principal-component scores of the standardised columns, with explained-variance shares."""
    rows = space_rows(spark, folder)
    z, kept = standardise(rows, SPACE_COLUMNS)
    zcols = [f"z_{c}" for c in kept]
    values, vectors = principal_components(z, zcols)
    share = (values / values.sum()).tolist() if values.sum() > 0 else [None] * len(values)
    pcs = []
    for j in range(len(SPACE_COLUMNS)):
        if j < len(kept):
            expr = F.lit(0.0)
            for i, c in enumerate(zcols):
                expr = expr + F.lit(float(vectors[i, j])) * F.col(c)
            pcs.append(expr.alias(f"pc{j + 1}"))
        else:
            pcs.append(F.lit(None).cast("double").alias(f"pc{j + 1}"))
    explained = F.array(*[F.lit(float(s)) for s in share]).cast("array<double>")
    return z.select("listing_id", *pcs, explained.alias("explained"))


def listings_similar(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar other listings of every listing in standardised space."""
    rows = space_rows(spark, folder)
    z, kept = standardise(rows, SPACE_COLUMNS)
    return nearest_neighbours(z, "listing_id", [f"z_{c}" for c in kept], k)


def nearest_to_given(points: DataFrame, key: str, given: DataFrame, cols: list[str], k: int = 5) -> DataFrame:
    """The ``k`` rows of ``points`` nearest to each row of ``given``, a query set that fits in memory.

    Columns count in units of their deviation over ``points``.  Every task
    compares its rows with all queries, batch by batch, and keeps the best
    ``k`` of each.  Returns the columns of ``given`` with ``rank``, ``key``
    and ``distance``; ties go to the smaller key.
    """
    scales = column_scales(points, cols)
    queries = given.toPandas()

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"query": [], key: [], "distance": []}).astype({"query": "int64", key: "int64"})
        for batch in filter(len, batches):
            squares = np.zeros((len(batch), len(queries)))
            for c, (_, deviation) in scales.items():
                squares += ((batch[c].to_numpy(float)[:, None] - queries[c].to_numpy(float)) / deviation) ** 2
            place = min(k, len(batch)) - 1
            row, query = np.nonzero(squares <= np.partition(squares, place, axis=0)[place])
            found = pd.DataFrame({"query": query, key: batch[key].to_numpy()[row], "distance": np.sqrt(squares[row, query])})
            kept = pd.concat([kept, found]).sort_values(["query", "distance", key]).groupby("query").head(k)
        yield kept

    found = points.select(key, *cols).mapInPandas(best, f"query long, {key} long, distance double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", key))
    named = given.sparkSession.createDataFrame(queries.assign(query=range(len(queries))), given.schema.add("query", "long"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(named, "query").select(*given.columns, "rank", key, "distance")


def similar_to_given(spark: SparkSession, folder: str, given: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar listings of each described flat; missing areas of listings are estimated first."""
    filled = impute_by_model(clean(spark, folder), "square_meters", IMPUTATION_FEATURES, "filled").withColumn("square_meters", F.col("filled"))
    order = [F.col("price").desc(), *(F.col(c).asc() for c in CLEAN_COLUMNS if c not in ("listing_id", "price"))]
    searched = keep_first(filled.where(complete(GIVEN_COLUMNS)).select(*CLEAN_COLUMNS), ["listing_id"], order)
    return nearest_to_given(searched, "listing_id", given, GIVEN_COLUMNS, k)
