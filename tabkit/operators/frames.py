"""General table operators with NULL rules that Spark's built-ins do not give directly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_in(df: DataFrame, col: str, values: Sequence, negate: bool = False, keep_missing_when_negated: bool = True) -> DataFrame:
    """Rows whose ``col`` is in ``values`` (or not in them with ``negate``).

    SQL's ``NOT IN`` drops NULLs; with ``keep_missing_when_negated`` the
    negated form keeps them, as data-frame languages do.
    """
    member = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    if not negate:
        return df.where(member)
    cond = ~member if keep_missing_when_negated else (~member & F.col(col).isNotNull())
    return df.where(cond)


def filter_finite(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is present, not NaN and not infinite."""
    c = F.col(col).cast("double")
    return df.where(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))


def recode(df: DataFrame, col: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Replace listed values of ``col`` and keep the rest; a value listed with None becomes NULL."""
    target = out or col
    if not mapping:
        return df.withColumn(target, F.col(col))
    listed = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return df.withColumn(target, F.when(F.map_contains_key(listed, F.col(col)), listed[F.col(col)]).otherwise(F.col(col)))


def value_counts(df: DataFrame, col: str, levels: Sequence | None = None) -> DataFrame:
    """Count of each non-missing value; with ``levels``, every level is listed, unused ones with 0."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if levels is None:
        return counts
    spark = df.sparkSession
    lv = spark.createDataFrame([(v,) for v in levels], df.select(col).schema)
    return lv.join(counts, col, "full").fillna(0, ["count"])


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with a missing value counted as one more value."""
    return df.agg(
        (F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))).cast("bigint").alias("distinct_values")
    )


def conditional_share(df: DataFrame, col: str, predicate: Column) -> DataFrame:
    """Non-missing values of ``col``, how many satisfy ``predicate`` and their share (NULL when none are known)."""
    agg = df.agg(F.count(col).alias("known"), F.count_if(F.col(col).isNotNull() & predicate).alias("matching"))
    return agg.withColumn("share", F.try_divide(F.col("matching").cast("double"), F.col("known")))


def mode_with_count(df: DataFrame, col: str) -> DataFrame:
    """The most frequent non-missing value and its count; the smallest value wins ties."""
    counts = value_counts(df, col)
    return counts.orderBy(F.col("count").desc(), F.col(col).asc()).limit(1)


def pair_matrix(pairs: DataFrame, a: str, b: str, value: str, diagonal, names: DataFrame | None = None) -> DataFrame:
    """Mirror one-sided pair results (a < b) into a symmetric long matrix, with ``diagonal`` on (x, x).

    ``names`` lists the members for the diagonal (one column); by default the
    members seen in ``pairs``.
    """
    mirrored = pairs.select(F.col(b).alias(a), F.col(a).alias(b), value)
    members = names if names is not None else pairs.select(F.col(a).alias("__m")).union(pairs.select(F.col(b).alias("__m")))
    members = members.toDF("__m").distinct()
    diag = members.select(F.col("__m").alias(a), F.col("__m").alias(b), F.lit(diagonal).alias(value))
    return pairs.select(a, b, value).unionByName(mirrored).unionByName(diag)


def euclidean(a: str | Column, b: str | Column) -> Column:
    """Euclidean distance between two equal-length numeric arrays."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    sq = F.zip_with(ca, cb, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def distinct_estimates(df: DataFrame, by: str, value: str, name: str, exact_to: int = 100, lg_k: int = 14) -> DataFrame:
    """Distinct non-null values of ``value`` per ``by``: estimated for large groups, exact up to ``exact_to``.

    A mergeable sketch (2^``lg_k`` buckets, about 0.8% relative error) sends
    one small summary per group and task over the network.  It can mistake two
    values for one, so groups that it puts near ``exact_to`` or below are
    counted again exactly; each of them has few distinct values to shuffle.
    """
    sketched = df.groupBy(by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("__estimate"))
    small = sketched.where(F.col("__estimate") <= 1.1 * exact_to).select(F.col(by).alias("__small"))
    pairs = df.select(F.col(by).alias("__by"), F.col(value).alias("__value")).distinct()
    counted = (
        pairs.join(small, F.col("__by").eqNullSafe(F.col("__small")), "left_semi")
        .groupBy("__by")
        .agg(F.count("__value").alias("__exact"))
    )
    return sketched.join(counted, F.col(by).eqNullSafe(F.col("__by")), "left").select(
        by, F.coalesce("__exact", "__estimate").alias(name)
    )
