"""Degenerate inputs: single groups, constant columns, empty selections, ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabkit.operators.linear import fit_ols
from tabkit.operators.ranks import exact_quantiles
from tabkit.plans import listing_stats as T
from tabkit.plans import listings as L
from tabkit.plans.listing_space import nearest_neighbours


def test_anova_single_value_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "g string, v double")
    row = T.one_way_anova(df, "v", "g").collect()[0]
    assert row.df_within == 0 and row.f_statistic is None and row.p_value is None


def test_tukey_without_residual_degrees(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "g string, v double")
    row = T.tukey_hsd(df, "v", "g").collect()[0]
    assert row.p_adjusted is None and row["diff"] == 1.0


def test_kruskal_one_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0)], "g string, v double")
    row = T.kruskal_wallis(df, "v", "g").collect()[0]
    assert row.groups == 1 and row.df == 0 and row.p_value is None


def test_share_without_trials(spark):
    df = spark.createDataFrame([(None,), (None,)], "bedrooms int")
    row = T.proportion_test(df, F.col("bedrooms") == 3, F.col("bedrooms").isNotNull()).collect()[0]
    assert row.trials == 0 and row.share is None and row.ci_low is None


def test_correlation_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.var_a, r.var_b): r.r for r in T.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "b")] is None


def test_linear_fit_too_few_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "y double, x double")
    fit = fit_ols(df, "y", ["x"])
    assert fit.n == 1 and fit.std_error[0] is None
    empty = fit_ols(df.where("y > 5"), "y", ["x"])
    assert empty.n == 0 and empty.estimate[0] is None


def test_quantiles_single_value_and_ties(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("b", 1.0), ("b", 5.0)], "g string, v double")
    got = {r.g: (r.n, r.q1, r.q3) for r in exact_quantiles(df, "v", [0.25, 0.75], by=["g"], names=["q1", "q3"]).collect()}
    assert got["a"] == (1, 3.0, 3.0)
    assert got["b"] == (3, 1.0, 3.0)


def test_histogram_constant(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (None,)], "p double")
    rows = L.histogram(df, "p", 10).collect()
    assert [(r.bin, r["count"], r.lower, r.upper) for r in rows] == [(1, 2, 4.0, 4.0)]


def test_neighbours_with_few_points(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 1.0)], "id bigint, a double")
    got = nearest_neighbours(df, "id", ["a"], k=5).orderBy("id", "rank").collect()
    assert [(r.id, r.rank, r.neighbour_id) for r in got] == [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 1), (3, 1, 2), (3, 2, 1)]


@pytest.mark.parametrize("n", [3, 4, 5, 6, 11, 12])
def test_shapiro_small_groups_in_range(spark, n):
    df = spark.createDataFrame([("g", float(i * i % 7 + i)) for i in range(n)], "g string, v double")
    row = T.shapiro_wilk(df, "v", "g").collect()[0]
    assert 0 < row.w <= 1 and 0 <= row.p_value <= 1
