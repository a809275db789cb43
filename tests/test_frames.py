"""General table operators on small made-up rows, including NULLs and ties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabkit.operators import frames


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [("a", 1.0), ("b", None), (None, float("nan")), ("a", float("inf")), ("c", 0.0), ("b", 2.0)], "k string, v double"
    )


def test_filter_in_null_rules(rows):
    assert sorted(r.k for r in frames.filter_in(rows, "k", ["a"]).collect()) == ["a", "a"]
    kept = [r.k for r in frames.filter_in(rows, "k", ["a"], negate=True).collect()]
    assert sorted(kept, key=str) == sorted(["b", None, "c", "b"], key=str)
    sql_like = [r.k for r in frames.filter_in(rows, "k", ["a"], negate=True, keep_missing_when_negated=False).collect()]
    assert None not in sql_like


def test_filter_finite(rows):
    assert sorted(r.v for r in frames.filter_finite(rows, "v").collect()) == [0.0, 1.0, 2.0]


def test_recode_small_and_large(spark, rows):
    got = {r.k: r.k2 for r in frames.recode(rows, "k", {"a": "A"}, out="k2").collect() if r.k}
    assert got == {"a": "A", "b": "b", "c": "c"}
    big = {f"x{i}": f"y{i}" for i in range(300)} | {"b": "B"}
    got = {r.k: r.k2 for r in frames.recode(rows, "k", big, out="k2").collect() if r.k}
    assert got == {"a": "a", "b": "B", "c": "c"}


def test_counts_modes_and_shares(spark, rows):
    vc = {r.k: r["count"] for r in frames.value_counts(rows, "k", levels=["a", "b", "c", "d"]).collect()}
    assert vc == {"a": 2, "b": 2, "c": 1, "d": 0}
    assert frames.distinct_count(rows, "k").collect()[0].distinct_values == 4
    mode = frames.mode_with_count(rows, "k").collect()[0]
    assert (mode.k, mode["count"]) == ("a", 2)
    share = frames.conditional_share(rows, "v", F.col("v") == 0).collect()[0]
    assert (share.known, share.matching) == (5, 1)
    assert share.share == pytest.approx(0.2)


def test_pair_matrix_and_euclidean(spark):
    pairs = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.25)], "x string, y string, d double")
    m = {(r.x, r.y): r.d for r in frames.pair_matrix(pairs, "x", "y", "d", 0.0).collect()}
    assert m[("b", "a")] == 0.5 and m[("c", "a")] == 0.25 and m[("b", "b")] == 0.0
    assert len(m) == 7
    df = spark.createDataFrame([([0.0, 3.0], [4.0, 0.0])], "a array<double>, b array<double>")
    assert df.select(frames.euclidean("a", "b")).collect()[0][0] == pytest.approx(5.0)
    assert not math.isnan(df.select(frames.euclidean("a", "a")).collect()[0][0])


def test_recode_to_missing(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    for extra in (0, 400):
        mapping = {"a": None, **{f"x{i}": "y" for i in range(extra)}}
        got = [r.k for r in frames.recode(rows, "k", mapping).collect()]
        assert got == [None, "b", None]
