"""Hypothesis tests, correlation, linear models and neighbourhood clustering on listings.

Every pass over listing rows is a Spark aggregation: rank tests use value
counts and distributed mid-ranks, the analysis of variance and Tukey's test
use per-group moments, and least squares uses one Gram-matrix aggregation.
Distribution functions then run on the few aggregated numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.operators.distributions import (
    binom_test_two_sided,
    chi2_sf,
    clopper_pearson,
    f_sf,
    norm_cdf,
    norm_sf,
    norm_ppf,
    norm_ppf_array,
    qtukey,
    tukey_sf,
)
from tabkit.functions.columns import count_items
from tabkit.functions.vectorized import batch_udf
from tabkit.operators.frames import pair_matrix
from tabkit.operators.linear import complete, fit_ols, fit_table
from tabkit.operators.ranks import exact_quantiles, mid_ranks, numbered_within
from tabkit.plans.listings import clean, listings

LINEAR_FEATURES = ["accommodates", "bathrooms", "bedrooms", "square_meters"]
IMPUTATION_FEATURES = ["accommodates", "bathrooms", "bedrooms", "beds", "price", "review_scores_rating"]
CORRELATION_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds", "price", "square_feet"]
GAP_TOLERANT_COLUMNS = [
    "accommodates", "bathrooms", "bedrooms", "beds", "security_deposit", "cleaning_fee", "price", "guests_included",
    "extra_people", "review_scores_rating", "latitude", "longitude", "n_amenities",
]
CLUSTER_HEIGHT = 0.4


# ---------------------------------------------------------------- rank tests


def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across groups, with chi-square p-value.

    Prices are reduced to (group, value) counts; mid-ranks of the distinct
    values come from a distributed running total, so no task ever sees all
    values of a group.
    """
    vals = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(group, F.col(value).cast("double").alias("v"))
    per_gv = vals.groupBy(group, "v").agg(F.count(F.lit(1)).alias("t"))
    per_v = per_gv.groupBy("v").agg(F.sum("t").alias("t"))
    ranked = mid_ranks(per_v, "v", "t")
    ties = ranked.agg(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie_sum"))
    sums = (
        per_gv.join(ranked.select("v", "mid_rank"), "v")
        .groupBy(group)
        .agg(F.sum("t").alias("n_i"), F.sum(F.col("t") * F.col("mid_rank")).alias("r_i"))
    )
    total = sums.agg(
        F.sum("n_i").alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("r_i") * F.col("r_i") / F.col("n_i")).alias("ssr"),
    ).crossJoin(ties)
    n = F.col("n").cast("double")
    h = 12.0 / (n * (n + 1)) * F.col("ssr") - 3 * (n + 1)
    correction = 1 - F.col("tie_sum") / (n * n * n - n)
    stat = F.try_divide(h, correction)
    out = total.select(
        F.col("n").cast("bigint").alias("n"),
        F.col("groups").cast("bigint").alias("groups"),
        stat.alias("statistic"),
        (F.col("groups") - 1).cast("bigint").alias("df"),
    )
    return out.withColumn("p_value", _chi2_sf_udf(F.col("statistic"), F.col("df").cast("double")))


@batch_udf("double")
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if (pd.isna(a) or pd.isna(b) or b <= 0) else chi2_sf(a, b) for a, b in zip(x, df)], dtype="float64")


def listings_price_kruskal(spark: SparkSession, folder: str) -> DataFrame:
    """Kruskal-Wallis test of nightly price across room types."""
    return kruskal_wallis(listings(spark, folder), "price", "room_type")


def _exact_rank_sum_p(w: float, na: int, nb: int) -> float:
    """Exact two-sided Mann-Whitney p for untied samples (counts of rank-sum arrangements)."""
    max_u = na * nb
    # ways[i][j][u]: arrangements of i x's and j y's with statistic u, built up one element at a time
    prev = [np.zeros(max_u + 1) for _ in range(nb + 1)]
    for j in range(nb + 1):
        prev[j][0] = 1.0
    for i in range(1, na + 1):
        cur = [np.zeros(max_u + 1) for _ in range(nb + 1)]
        cur[0][0] = 1.0
        for j in range(1, nb + 1):
            shifted = np.zeros(max_u + 1)
            shifted[j:] = prev[j][: max_u + 1 - j]
            cur[j] = shifted + cur[j - 1]
        prev = cur
    dist = prev[nb]
    dist = dist / dist.sum()
    cdf = np.cumsum(dist)
    if w > max_u / 2:
        k = int(round(w)) - 1
        p = 1.0 - (cdf[k] if k >= 0 else 0.0)
    else:
        p = cdf[int(round(w))]
    return float(min(1.0, 2 * p))


def rank_sum_p(w: float, na: int, nb: int, tie_sum: float, has_ties: bool) -> float:
    """Two-sided Mann-Whitney p: exact for small untied samples, else normal with corrections."""
    if na < 50 and nb < 50 and not has_ties:
        return _exact_rank_sum_p(w, na, nb)
    n = na + nb
    z = w - na * nb / 2.0
    sigma = math.sqrt((na * nb / 12.0) * ((n + 1) - tie_sum / (n * (n - 1))))
    if sigma == 0:
        return float("nan")
    z = (z - math.copysign(0.5, z) if z != 0 else 0.0) / sigma
    return min(1.0, 2 * min(norm_cdf(z), norm_sf(z)))


@batch_udf("double")
def _rank_sum_p_udf(w: pd.Series, na: pd.Series, nb: pd.Series, ties: pd.Series, has: pd.Series) -> pd.Series:
    return pd.Series([rank_sum_p(*args) for args in zip(w, na, nb, ties, has)], dtype="float64")


def adjust_bh(df: DataFrame, p: str, name: str = "p_adjusted") -> DataFrame:
    """Benjamini-Hochberg: from the largest p down, the running minimum of p·m/rank, capped at 1.  Equal p share it.

    The input is a table of tests (one row per comparison), not data rows.
    """
    m = Window.partitionBy()
    by_p = Window.orderBy(F.col(p).asc_nulls_last())
    desc = Window.orderBy(F.col(p).desc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn("__m", F.count(F.col(p)).over(m)).withColumn("__r", F.row_number().over(by_p))
    out = out.withColumn("__x", F.col(p) * F.col("__m") / F.col("__r"))
    return out.withColumn(name, F.least(F.lit(1.0), F.min("__x").over(desc))).drop("__m", "__r", "__x")


def pairwise_rank_sum(df: DataFrame, value: str, group: str) -> DataFrame:
    """Two-sided rank-sum tests for every pair of groups a < b, ranked within each pair, BH-adjusted."""
    vals = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(group, F.col(value).cast("double").alias("v"))
    per_gv = vals.groupBy(group, "v").agg(F.count(F.lit(1)).alias("t"))
    groups = per_gv.select(group).distinct()
    pairs = groups.alias("a").crossJoin(groups.alias("b")).where(F.col(f"a.{group}") < F.col(f"b.{group}")).select(
        F.col(f"a.{group}").alias("group_a"), F.col(f"b.{group}").alias("group_b")
    )
    side_a = per_gv.join(pairs, per_gv[group] == pairs["group_a"]).select(
        "group_a", "group_b", "v", F.col("t").alias("ta"), F.lit(0).cast("bigint").alias("tb")
    )
    side_b = per_gv.join(pairs, per_gv[group] == pairs["group_b"]).select(
        "group_a", "group_b", "v", F.lit(0).cast("bigint").alias("ta"), F.col("t").alias("tb")
    )
    pair_counts = side_a.unionByName(side_b).groupBy("group_a", "group_b", "v").agg(
        F.sum("ta").alias("ta"), F.sum("tb").alias("tb")
    ).withColumn("t", F.col("ta") + F.col("tb"))
    ranked = mid_ranks(pair_counts, "v", "t", by=["group_a", "group_b"])
    stats = ranked.groupBy("group_a", "group_b").agg(
        F.sum("ta").alias("n_a"),
        F.sum("tb").alias("n_b"),
        F.sum(F.col("ta") * F.col("mid_rank")).alias("r_a"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie_sum"),
        F.max(F.col("t") > 1).alias("has_ties"),
    )
    stats = stats.withColumn("w", F.col("r_a") - F.col("n_a") * (F.col("n_a") + 1) / 2.0)
    tested = stats.withColumn(
        "p_value", _rank_sum_p_udf(F.col("w"), F.col("n_a"), F.col("n_b"), F.col("tie_sum"), F.col("has_ties"))
    )
    return adjust_bh(tested, "p_value").select(
        "group_a", "group_b", F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"), "w", "p_value", "p_adjusted"
    )


def listings_price_pairwise_rank_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise rank-sum tests of price between room types, BH-adjusted."""
    return pairwise_rank_sum(listings(spark, folder), "price", "room_type")


# ---------------------------------------------------------------- variance across groups


def _area_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder).where(F.col("square_meters").isNotNull())


def group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    """Count, mean and within-group sum of squares per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_i"),
        F.avg(value).alias("mean_i"),
        F.coalesce(F.var_samp(value) * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("ss_i"),
    )


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way analysis of variance: sums of squares, degrees of freedom, F and p."""
    moments = group_moments(df, value, group)
    grand = moments.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n_i").alias("n"),
        (F.sum(F.col("n_i") * F.col("mean_i")) / F.sum("n_i")).alias("grand"),
        F.sum("ss_i").alias("ss_within"),
    )
    between = moments.crossJoin(grand).agg(
        F.first("groups").alias("groups"),
        F.first("n").alias("n"),
        F.sum(F.col("n_i") * F.pow(F.col("mean_i") - F.col("grand"), 2)).alias("ss_between"),
        F.first("ss_within").alias("ss_within"),
    )
    out = between.select(
        F.col("groups").cast("bigint"),
        F.col("n").cast("bigint"),
        "ss_between",
        "ss_within",
        (F.col("groups") - 1).cast("bigint").alias("df_between"),
        (F.col("n") - F.col("groups")).cast("bigint").alias("df_within"),
    )
    f = F.when(
        (F.col("df_within") > 0) & (F.col("ss_within") > 0) & (F.col("df_between") > 0),
        (F.col("ss_between") / F.col("df_between")) / (F.col("ss_within") / F.col("df_within")),
    )
    out = out.withColumn("f_statistic", f)
    return out.withColumn("p_value", _f_sf_udf(F.col("f_statistic"), F.col("df_between"), F.col("df_within")))


@batch_udf("double")
def _f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(x) else f_sf(x, a, b) for x, a, b in zip(f, d1, d2)], dtype="float64")


def listings_area_anova(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis of variance of listing area across neighbourhoods."""
    return one_way_anova(_area_rows(spark, folder), "square_meters", "neighbourhood")


@batch_udf("double")
def _tukey_sf_udf(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (pd.isna(a) or b < 2 or c <= 0) else tukey_sf(a, int(b), float(c)) for a, b, c in zip(q, k, df)],
        dtype="float64",
    )


@batch_udf("double")
def _qtukey_udf(k: pd.Series, df: pd.Series) -> pd.Series:
    cache: dict = {}
    out = []
    for b, c in zip(k, df):
        if b < 2 or c <= 0:
            out.append(None)
            continue
        key = (int(b), float(c))
        if key not in cache:
            cache[key] = qtukey(0.95, int(b), float(c))
        out.append(cache[key])
    return pd.Series(out, dtype="float64")


def tukey_hsd(df: DataFrame, value: str, group: str) -> DataFrame:
    """Tukey honest-significant-difference comparisons for every pair of groups a < b."""
    moments = group_moments(df, value, group)
    pooled = moments.agg(
        F.count(F.lit(1)).alias("k"), (F.sum("n_i") - F.count(F.lit(1))).alias("dfw"), F.sum("ss_i").alias("ssw")
    ).withColumn("mse", F.try_divide(F.col("ssw"), F.col("dfw")))
    a = moments.select(F.col(group).alias("group_a"), F.col("n_i").alias("n_a"), F.col("mean_i").alias("m_a"))
    b = moments.select(F.col(group).alias("group_b"), F.col("n_i").alias("n_b"), F.col("mean_i").alias("m_b"))
    pairs = a.crossJoin(b).where(F.col("group_a") < F.col("group_b")).crossJoin(pooled)
    se = F.sqrt(F.col("mse") / 2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    pairs = pairs.withColumn("diff", F.col("m_b") - F.col("m_a")).withColumn("se", se)
    pairs = pairs.withColumn("q", F.try_divide(F.abs(F.col("diff")), F.col("se")))
    pairs = pairs.withColumn("q_crit", _qtukey_udf(F.col("k"), F.col("dfw").cast("double")))
    pairs = pairs.withColumn("p_adjusted", _tukey_sf_udf(F.col("q"), F.col("k"), F.col("dfw").cast("double")))
    return pairs.select(
        "group_a",
        "group_b",
        "diff",
        (F.col("diff") - F.col("q_crit") * F.col("se")).alias("ci_low"),
        (F.col("diff") + F.col("q_crit") * F.col("se")).alias("ci_high"),
        "p_adjusted",
    )


def listings_area_tukey(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey comparisons of mean listing area between neighbourhoods."""
    return tukey_hsd(_area_rows(spark, folder), "square_meters", "neighbourhood")


def distance_matrix(tukey: DataFrame, groups: DataFrame) -> DataFrame:
    """Long symmetric matrix: distance 1 − round(p, 4) per ordered pair, 0 on the diagonal."""
    one = tukey.select(
        F.col("group_a").alias("neighbourhood_a"), F.col("group_b").alias("neighbourhood_b"), "p_adjusted"
    )
    full = pair_matrix(one, "neighbourhood_a", "neighbourhood_b", "p_adjusted", 1.0, names=groups)
    return full.withColumn(
        "distance",
        F.when(F.col("neighbourhood_a") == F.col("neighbourhood_b"), F.lit(0.0)).otherwise(
            1.0 - F.round(F.col("p_adjusted"), 4)
        ),
    )


def listings_area_distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Symmetric long matrix of neighbourhood distances from Tukey p-values."""
    rows = _area_rows(spark, folder)
    groups = rows.select(F.col("neighbourhood").alias("g")).distinct()
    return distance_matrix(tukey_hsd(rows, "square_meters", "neighbourhood"), groups)


def linkage_merges(names: list[str], dist: dict[tuple[str, str], float]) -> list[tuple[float, list[str], list[str]]]:
    """Complete-linkage merges from single names to one cluster: height and the members of both clusters.

    Each merges the two clusters whose members are at most the least distance
    apart; ties go to the clusters with the smallest names.  ``names`` are in
    order, and a cluster keeps the place of its smallest name.  An undefined
    distance keeps clusters apart.
    """
    apart = np.array([[np.inf if a == b else dist[(a, b) if (a, b) in dist else (b, a)] for b in names] for a in names], dtype=float)
    apart[np.isnan(apart)] = np.inf
    members = [[name] for name in names]
    merges = []
    while np.isfinite(apart).any():
        i, j = sorted(divmod(int(np.argmin(apart)), len(names)))
        merges.append((float(apart[i, j]), members[i], members[j]))
        members[i] = sorted(members[i] + members[j], key=names.index)
        apart[i] = apart[:, i] = np.maximum(apart[i], apart[j])
        apart[j] = apart[:, j] = np.inf
    return merges


def complete_linkage(names: list[str], dist: dict[tuple[str, str], float], height: float) -> dict[str, str]:
    """Complete-linkage clusters cut at ``height``; each name maps to its cluster's smallest name."""
    labels = {name: name for name in names}
    for reached, first, second in linkage_merges(sorted(names), dist):
        if reached <= height:
            labels |= dict.fromkeys(second, first[0])
    return labels


def listings_neighbourhood_clusters(spark: SparkSession, folder: str, height: float = CLUSTER_HEIGHT) -> DataFrame:
    """Label neighbourhoods by complete-linkage clusters of their Tukey distances.

    The distance matrix has one row per pair of neighbourhoods, so only a
    groups × groups table reaches the driver for the linkage.
    """
    cleaned = clean(spark, folder)
    rows = cleaned.where(F.col("square_meters").isNotNull())
    groups = rows.select(F.col("neighbourhood").alias("g")).distinct()
    matrix = distance_matrix(tukey_hsd(rows, "square_meters", "neighbourhood"), groups).collect()
    names = sorted({r.neighbourhood_a for r in matrix})
    dist = {(r.neighbourhood_a, r.neighbourhood_b): r.distance for r in matrix}
    labels = complete_linkage(names, dist, height)
    label_df = spark.createDataFrame(sorted(labels.items()), "neighbourhood string, cluster string")
    sizes = label_df.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    counts = cleaned.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("listings"))
    return label_df.join(sizes, "cluster").join(counts, "neighbourhood", "left").select(
        "neighbourhood", "cluster", "cluster_size", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings")
    )


# ---------------------------------------------------------------- shares and correlation


@batch_udf("array<double>")
def _share_inference_udf(x: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for s, t in zip(x, n):
        if pd.isna(t) or t == 0:
            out.append([None, None, None])
            continue
        lo, hi = clopper_pearson(int(s), int(t))
        out.append([lo, hi, binom_test_two_sided(int(s), int(t), 0.5)])
    return pd.Series(out)


def proportion_test(df: DataFrame, predicate: F.Column, known: F.Column, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows where ``predicate`` holds among rows where ``known`` is true, with exact inference, per ``by``."""
    agg = df.groupBy(*by).agg(
        F.count_if(known & predicate).alias("successes"),
        F.count_if(known).alias("trials"),
    )
    inf = _share_inference_udf(F.col("successes"), F.col("trials"))
    return agg.select(
        *by,
        "successes",
        "trials",
        F.try_divide(F.col("successes").cast("double"), F.col("trials")).alias("share"),
        inf.alias("__i"),
    ).select(*by, "successes", "trials", "share", F.col("__i")[0].alias("ci_low"), F.col("__i")[1].alias("ci_high"),
             F.col("__i")[2].alias("p_value"))


def listings_three_bedroom_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of three-bedroom listings with exact interval and binomial test."""
    return proportion_test(listings(spark, folder), F.col("bedrooms") == 3, F.col("bedrooms").isNotNull())


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows complete on all columns, in long form.

    One aggregation computes every covariance; each unordered pair is
    computed once and mirrored, so r(a, b) equals r(b, a) exactly.
    """
    rows = df.where(complete(columns)).select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            aggs.append(F.covar_samp(a, columns[j]).alias(f"c{i}_{j}"))
    agg = rows.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            cov = F.col(f"c{lo}_{hi}")
            va, vb = F.col(f"c{i}_{i}"), F.col(f"c{j}_{j}")
            r = F.when((va > 0) & (vb > 0) & (F.col("n") >= 2), cov / F.sqrt(va * vb))
            if i == j:
                r = F.when((va > 0) & (F.col("n") >= 2), F.lit(1.0))
            entries.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), r.alias("r")))
    return agg.select("n", F.explode(F.array(*entries)).alias("e")).select("e.var_a", "e.var_b", "e.r", "n")


def listings_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation matrix of the main numeric listing columns."""
    return correlation_matrix(listings(spark, folder), CORRELATION_COLUMNS)


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, each over the rows that have both values.

    Rows spread into their pairs of columns, which combine within each task.
    """
    places = range(len(columns))
    pairs = F.array(
        *(
            F.struct(F.lit(i).alias("low"), F.lit(j).alias("high"), F.col(columns[i]).cast("double").alias("x"), F.col(columns[j]).cast("double").alias("y"))
            for i in places
            for j in places[i:]
        )
    )
    both = df.select(F.explode(pairs).alias("p")).select("p.*").where("x is not null and y is not null")
    found = both.groupBy("low", "high").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("xy"), F.var_samp("x").alias("xx"), F.var_samp("y").alias("yy")
    )
    names = [(a, b, min(i, j), max(i, j)) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    grid = df.sparkSession.createDataFrame(names, "var_a string, var_b string, low int, high int")
    r = F.when(F.col("low") == F.col("high"), 1.0).otherwise(F.col("xy") / F.sqrt(F.col("xx")) / F.sqrt(F.col("yy")))
    return grid.join(F.broadcast(found), ["low", "high"], "left").select(
        "var_a", "var_b", F.when((F.col("n") > 1) & (F.col("xx") > 0) & (F.col("yy") > 0), r).alias("r"), F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def listings_correlation_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation matrix in which a gap in one column doesn't drop the row for the others; no fee counts as 0."""
    rows = listings(spark, folder).withColumn("n_amenities", count_items("amenities", ","))
    return pairwise_correlation(rows.fillna(0, ["security_deposit", "cleaning_fee"]), GAP_TOLERANT_COLUMNS)


# ---------------------------------------------------------------- linear models


def _linear_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder).where(complete(["price", *LINEAR_FEATURES]))


def price_model(spark: SparkSession, folder: str):
    """Least-squares price model on guests, bathrooms, bedrooms and area."""
    return fit_ols(_linear_rows(spark, folder), "price", LINEAR_FEATURES)


def listings_price_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient table and fit statistics of the price model."""
    return fit_table(spark, price_model(spark, folder))


def fit_metrics(rows: DataFrame, observed: str, fitted: F.Column) -> DataFrame:
    """MSE, RMSE, MAE, 1 − SSE/SST and squared correlation of observed and fitted values, in one pass."""
    scored = rows.select(F.col(observed).cast("double").alias("y"), fitted.alias("f")).withColumn("e", F.col("y") - F.col("f"))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("e") * F.col("e")).alias("mse"),
        F.avg(F.abs("e")).alias("mae"),
        F.sum(F.col("e") * F.col("e")).alias("sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("sst"),
        F.covar_samp("y", "f").alias("cov"),
        F.var_samp("y").alias("vy"),
        F.var_samp("f").alias("vf"),
    )
    return agg.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
        F.when((F.col("vy") > 0) & (F.col("vf") > 0), F.col("cov") * F.col("cov") / (F.col("vy") * F.col("vf"))).alias(
            "r2_corr"
        ),
    )


def listings_linear_fit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Residual error metrics of the price model on its own rows."""
    fit = price_model(spark, folder)
    scored = residuals(_linear_rows(spark, folder), fit, "price")
    return fit_metrics(scored, "price", F.col("fitted"))


def residuals(rows: DataFrame, fit, observed: str) -> DataFrame:
    """Fitted value and observed minus fitted for every row of a least-squares fit."""
    return rows.withColumn("fitted", fit.predict()).withColumn("residual", F.col(observed) - F.col("fitted"))


def predict_price(rows: DataFrame, fit) -> DataFrame:
    """Score rows holding the model's feature columns with a fitted price model."""
    return rows.withColumn("predicted_price", fit.predict())


def impute_by_model(rows: DataFrame, target: str, features: list[str], filled: str) -> DataFrame:
    """Fill missing ``target`` values with a least-squares prediction from ``features``.

    The model is fitted on rows complete in target and features; observed
    values are never changed and a missing predictor leaves the value NULL.
    """
    fit = fit_ols(rows, target, features)
    prediction = fit.predict()
    return rows.withColumn(filled, F.coalesce(F.col(target), prediction)).withColumn(
        "imputed", F.col(target).isNull() & F.col(filled).isNotNull()
    )


def listings_area_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Listing areas with missing values filled by a least-squares prediction."""
    out = impute_by_model(clean(spark, folder), "square_meters", IMPUTATION_FEATURES, "square_meters_filled")
    return out.select("listing_id", "square_meters", "square_meters_filled", "imputed")


# ---------------------------------------------------------------- distribution shape


@batch_udf("double")
def _norm_ppf_udf(p: pd.Series) -> pd.Series:
    return pd.Series(norm_ppf_array(p.to_numpy(dtype=float)), dtype="float64")


def qq_points(df: DataFrame, value: str) -> DataFrame:
    """Sample against normal quantiles, with the line through the quartiles repeated on each row."""
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("sample"))
    numbered = numbered_within(vals, [], ["sample"], name="i")
    q = exact_quantiles(vals, "sample", [0.25, 0.75], names=["q1", "q3"])
    z25, z75 = norm_ppf(0.25), norm_ppf(0.75)
    slope = (F.col("q3") - F.col("q1")) / F.lit(z75 - z25)
    line = q.select("n", slope.alias("line_slope"), (F.col("q1") - slope * F.lit(z25)).alias("line_intercept"))
    a = F.when(F.col("n") <= 10, F.lit(3.0 / 8)).otherwise(F.lit(0.5))
    joined = numbered.crossJoin(F.broadcast(line))
    prob = (F.col("i") - a) / (F.col("n") + 1 - 2 * a)
    return joined.select(
        F.col("i").cast("bigint"), "sample", _norm_ppf_udf(prob).alias("theoretical"), "line_slope", "line_intercept"
    )


def listings_area_qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q points of listing area with the quartile line."""
    return qq_points(clean(spark, folder), "square_meters")


# Royston's (1995) polynomial approximations for the Shapiro-Wilk test.
SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def _poly(c: list[float], x: float) -> float:
    return sum(ci * x**i for i, ci in enumerate(c))


def _sw_coefficients(n: int, m1: float, m2: float, summ2: float) -> tuple[float, float, float]:
    """First two weights and the normaliser for the remaining ones."""
    if n == 3:
        return math.sqrt(0.5), 0.0, 1.0
    ssumm2 = math.sqrt(summ2)
    rsn = 1.0 / math.sqrt(n)
    a1 = _poly(SW_C1, rsn) - m1 / ssumm2
    if n > 5:
        a2 = -m2 / ssumm2 + _poly(SW_C2, rsn)
        fac = math.sqrt((summ2 - 2 * m1 * m1 - 2 * m2 * m2) / (1 - 2 * a1 * a1 - 2 * a2 * a2))
    else:
        fac = math.sqrt((summ2 - 2 * m1 * m1) / (1 - 2 * a1 * a1))
        a2 = -m2 / fac
    return a1, a2, fac


def _sw_p_value(w: float, n: int) -> float:
    if n == 3:
        return max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    w1 = 1.0 - w
    if w1 <= 0:
        return 1.0
    y = math.log(w1)
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        mu = _poly(SW_C3, n)
        sigma = math.exp(_poly(SW_C4, n))
    else:
        xx = math.log(n)
        mu = _poly(SW_C5, xx)
        sigma = math.exp(_poly(SW_C6, xx))
    return 1.0 - norm_cdf((y - mu) / sigma)


@batch_udf("array<double>")
def _sw_weights_udf(n: pd.Series, m1: pd.Series, m2: pd.Series, summ2: pd.Series) -> pd.Series:
    out = []
    for a, b, c, d in zip(n, m1, m2, summ2):
        out.append(list(_sw_coefficients(int(a), float(b), float(c), float(d))) if a >= 3 else [None, None, None])
    return pd.Series(out)


@batch_udf("double")
def _sw_p_udf(w: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else _sw_p_value(float(a), int(b)) for a, b in zip(w, n)], dtype="float64")


def shapiro_wilk(df: DataFrame, value: str, group: str) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (Royston's approximation), for groups of 3 or more.

    Each value's rank inside its group comes from a distributed sort; the
    expected normal order statistics and weights are column expressions, and
    W is a ratio of two per-group sums, so no group is gathered in one place.
    """
    vals = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("x"))
    numbered = numbered_within(vals, [group], ["x"], name="i")
    sizes = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("var"))
    rows = numbered.join(sizes, group).where(F.col("n") >= 3)
    rows = rows.withColumn("m", _norm_ppf_udf((F.col("i") - 0.375) / (F.col("n") + 0.25)))
    norms = rows.groupBy(group).agg(
        F.sum(F.col("m") * F.col("m")).alias("summ2"),
        F.min(F.when(F.col("i") == 1, F.col("m"))).alias("m1"),
        F.min(F.when(F.col("i") == 2, F.col("m"))).alias("m2"),
    )
    weights = sizes.join(norms, group).withColumn("__c", _sw_weights_udf(F.col("n"), F.col("m1"), F.col("m2"), F.col("summ2")))
    weights = weights.select(group, F.col("__c")[0].alias("a1"), F.col("__c")[1].alias("a2"), F.col("__c")[2].alias("fac"))
    rows = rows.join(weights, group)
    j = F.least(F.col("i"), F.col("n") + 1 - F.col("i"))
    sign = F.when(F.col("i") * 2 < F.col("n") + 1, F.lit(-1.0)).when(F.col("i") * 2 > F.col("n") + 1, F.lit(1.0)).otherwise(
        F.lit(0.0)
    )
    weight = (
        F.when(F.col("n") == 3, F.lit(math.sqrt(0.5)))
        .when(j == 1, F.col("a1"))
        .when((j == 2) & (F.col("n") > 5), F.col("a2"))
        .otherwise(F.abs(F.col("m")) / F.col("fac"))
    )
    sums = rows.groupBy(group, "n", "var").agg(F.sum(sign * weight * F.col("x")).alias("s"))
    w = F.when(F.col("var") > 0, F.least(F.lit(1.0), F.col("s") * F.col("s") / (F.col("var") * (F.col("n") - 1))))
    out = sums.select(group, F.col("n").cast("bigint"), w.alias("w"))
    return out.withColumn("p_value", _sw_p_udf(F.col("w"), F.col("n")))


def listings_area_normality(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk test of listing area per neighbourhood of the analysis table."""
    return shapiro_wilk(clean(spark, folder), "square_meters", "neighbourhood")


# ---------------------------------------------------------------- standardised space


def standardise(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Centre and scale by the sample deviation; columns with zero deviation are left out."""
    scales = column_scales(df, columns)
    return df.withColumns({f"z_{c}": (F.col(c) - F.lit(mean)) / F.lit(deviation) for c, (mean, deviation) in scales.items()}), list(scales)


def column_scales(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample deviation of each column whose deviation isn't zero."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]).collect()[0]
    return {c: (float(stats[f"m_{c}"]), float(stats[f"s_{c}"])) for c in columns if stats[f"s_{c}"]}


def principal_components(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and sign-fixed eigenvectors of the columns' correlation matrix."""
    corr = correlation_matrix(df, columns).collect()
    k = len(columns)
    mat = np.eye(k)
    index = {c: i for i, c in enumerate(columns)}
    for r in corr:
        if r.r is not None:
            mat[index[r.var_a], index[r.var_b]] = r.r
    values, vectors = np.linalg.eigh(mat)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for j in range(k):
        col = vectors[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            vectors[:, j] = -col
    return values, vectors
