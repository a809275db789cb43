"""Exact distributed order statistics against NumPy and pandas on made-up data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabkit.operators.frames import distinct_estimates
from tabkit.operators.ranks import exact_quantiles, mid_ranks, numbered_within


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    # made-up groups: one large and skewed, one small, one with many ties
    g = ["big"] * 4000 + ["small"] * 7 + ["ties"] * 500
    v = np.concatenate([rng.lognormal(3, 1, 4000), rng.normal(0, 1, 7), rng.integers(0, 5, 500).astype(float)])
    pdf = pd.DataFrame({"g": g, "v": v})
    return pdf, spark.createDataFrame(pdf).repartition(9)


def test_quantiles_match_numpy(values):
    pdf, df = values
    probs = [0.0, 0.1, 0.25, 0.5, 0.95, 1.0]
    got = exact_quantiles(df, "v", probs, by=["g"], names=[f"q{i}" for i in range(len(probs))]).toPandas().set_index("g")
    for g, grp in pdf.groupby("g"):
        exp = np.quantile(grp.v.to_numpy(), probs)
        assert got.loc[g, "n"] == len(grp)
        assert np.allclose(got.loc[g, [f"q{i}" for i in range(len(probs))]].to_numpy(float), exp, rtol=1e-12)


def test_mid_ranks_match_pandas(values):
    pdf, df = values
    counts = df.groupBy("g", "v").count().withColumnRenamed("count", "t")
    got = mid_ranks(counts, "v", "t", by=["g"]).toPandas()
    for g, grp in pdf.groupby("g"):
        ranks = grp.v.rank(method="average")
        exp = dict(zip(grp.v, ranks))
        mine = got[got.g == g]
        assert all(abs(r.mid_rank - exp[r.v]) < 1e-9 for r in mine.itertuples())


def test_numbered_within_groups(values):
    pdf, df = values
    got = numbered_within(df, ["g"], ["v"], name="i").toPandas()
    for g, grp in got.groupby("g"):
        assert sorted(grp.i.tolist()) == list(range(1, len(grp) + 1))
        assert grp.sort_values("i").v.is_monotonic_increasing


def test_common_value_spreads_over_ranges(spark):
    # made-up values, nine in ten of them equal
    df = spark.range(20_000).selectExpr("'g' AS g", "CASE WHEN id % 10 = 0 THEN double(id) ELSE 5.0 END AS v")
    numbered = numbered_within(df, ["g"], ["v"], name="i")
    assert sorted(r.i for r in numbered.select("i").collect()) == list(range(1, 20_001))
    held = numbered.where("v = 5").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert held.max() < 9_000


def test_small_distinct_counts_are_exact(spark):
    # made-up groups of just 100 values, and one large group; a missing key is a group too
    small = spark.range(2_000_000).selectExpr("id div 100 AS g", "uuid() AS v")
    assert distinct_estimates(small.checkpoint(), "g", "v", "n").where("n <> 100").isEmpty()
    large = spark.range(50_000).selectExpr("CAST(NULL AS BIGINT) AS g", "id AS v").union(spark.sql("SELECT 1L, CAST(NULL AS BIGINT)"))
    got = {r.g: r.n for r in distinct_estimates(large, "g", "v", "n").collect()}
    assert got[1] == 0 and abs(got[None] - 50_000) < 2_500
