"""Fit a nightly price model, store it and score whole tables with it.

The model is linear in size, host and place, with categories one-hot coded.
How missing values are filled is part of the stored model, so it scores any
table with these columns.  Fitting sums products over the rows in one pass; only
coefficients, means and category levels reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.plans.listing_models import FOLDS, side_by_side, with_folds
from tabkit.plans.listings import listings
from tabkit.session import scratch_path
from tabkit.sources.tables import replace_table

NUMBERS = [
    "accommodates", "bathrooms", "bedrooms", "beds", "guests_included", "extra_people", "minimum_nights", "number_of_reviews",
    "review_scores_rating", "latitude", "longitude", "cleaning_fee", "security_deposit",
]
CATEGORIES = ["room_type", "neighbourhood_cleansed", "property_type"]
RIDGE = 1e-3  # keeps categories that always occur together apart


def _usable(column: str) -> str:
    """SQL for a column as a finite number or NULL."""
    number = f"CAST({column} AS DOUBLE)"
    return f"CASE WHEN abs({number}) < CAST('Infinity' AS DOUBLE) THEN {number} END"


def fit_price_model(rows: DataFrame) -> PipelineModel | None:
    """A model of ``price`` fitted on the priced ``rows``; None without any."""
    priced = rows.where(_usable("price") + " IS NOT NULL")
    means = priced.agg(F.count(F.lit(1)).alias("rows"), *(F.avg(F.expr(_usable(c))).alias(c) for c in NUMBERS)).first()
    if not means.rows:
        return None
    filled = [f"coalesce({_usable(c)}, {means[c] or 0.0!r}D) AS {c}_filled" for c in NUMBERS]
    missing = [f"CAST({_usable(c)} IS NULL AS DOUBLE) AS {c}_missing" for c in NUMBERS]
    codes, flags = [f"{c}_code" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    numbers = [f"{c}_{kind}" for kind in ("filled", "missing") for c in NUMBERS]
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {', '.join(filled + missing)} FROM __THIS__"),
            StringIndexer(inputCols=CATEGORIES, outputCols=codes, stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
            VectorAssembler(inputCols=numbers + flags, outputCol="features"),
            LinearRegression(labelCol="price", featuresCol="features", predictionCol="predicted_price", regParam=RIDGE, solver="normal"),
        ]
    ).fit(priced)


def predict_prices(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``rows`` with ``predicted_price``, which is missing where there is no model."""
    if model is None:
        return rows.withColumn("predicted_price", F.lit(None).cast("double"))
    return model.transform(rows).select(*rows.columns, "predicted_price")


def score_prices(rows: DataFrame, model_path: str, folds: int = FOLDS) -> DataFrame:
    """``rows`` with the price that the other listings suggest, and how far theirs lies above it.

    Priced rows are scored by one of ``folds`` models, the one fitted without
    any row of their listing.  Rows without a price are scored by a model of
    all priced rows, which is stored at ``model_path`` and read back.
    """
    spark = rows.sparkSession
    is_priced = F.expr(_usable("price") + " IS NOT NULL")
    dealt = with_folds(rows, "listing_id", folds).withColumn("fold", F.when(is_priced, F.col("fold")).otherwise(-1))
    dealt = dealt.persist(StorageLevel.MEMORY_AND_DISK)
    # fold -1 takes no priced row away, so its model is that of all of them
    models = dict(zip(range(-1, folds), side_by_side(spark, lambda f: fit_price_model(dealt.where(F.col("fold") != f)), range(-1, folds))))
    if models[-1] is not None:
        models[-1].write().overwrite().save(model_path)
        models[-1] = PipelineModel.load(model_path)
    scored = reduce(DataFrame.union, [predict_prices(dealt.where(F.col("fold") == f), model) for f, model in models.items()])
    return scored.drop("fold").withColumn("difference", F.col("price") - F.col("predicted_price"))


def listings_price_scoring(spark: SparkSession, folder: str, table: str = "listings_price_scoring", model_path: str | None = None) -> DataFrame:
    """Score every listing, to price those without a price and find those priced unlike their peers."""
    scored = score_prices(listings(spark, folder), model_path or scratch_path(spark, "listings_price_model"))
    return replace_table(scored.select("listing_id", "price", "predicted_price", "difference"), table)
