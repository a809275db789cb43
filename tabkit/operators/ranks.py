"""Exact order statistics at any scale: quantiles, running totals and mid-ranks.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window without a partition runs in one task.  The
operators here sort with range partitioning instead, number the sorted rows
with per-range offsets, and look up only the few positions a quantile needs,
so the work spreads over all tasks however large or skewed a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabkit.operators.rows import global_row_number
from tabkit.session import ensure_checkpoint_dir


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), names: Sequence[str] | None = None
) -> DataFrame:
    """Linearly interpolated quantiles at position (n - 1)·p of each group's sorted non-null values.

    Returns one row per group with ``n`` and one column per probability
    (named by ``names`` or ``q<p>``).  Equal values collapse to one row with
    their count before anything is sorted, so a common value costs no more
    than a rare one.  Running counts then tell which value holds each wanted
    position.
    """
    by = list(by)
    names = list(names) if names else [f"q{str(p).replace('.', '_')}" for p in probs]
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__v"))
    counts = vals.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__t"))
    ranked = running_total(counts, [*by, "__v"], "__t", "__before")
    keys = [F.col(c).alias(f"__g{i}") for i, c in enumerate(by)]
    groups = ranked.groupBy(*keys).agg(F.min("__before").alias("__start"), F.sum("__t").alias("n")).where("n > 0")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate(by)], F.lit(True))
    first = F.col("__before") - F.col("__start")

    def value_at(position: Column) -> Column:
        return F.max(F.when((first <= position) & (position < first + F.col("__t")), F.col("__v")))

    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ends = [end for i, p in enumerate(places) for end in (value_at(F.floor(p)).alias(f"__lo{i}"), value_at(F.ceil(p)).alias(f"__hi{i}"))]
    found = ranked.join(groups, same).groupBy(*by, "n").agg(*ends)
    quantiles = [
        (F.col(f"__lo{i}") + (p - F.floor(p)) * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(name)
        for i, (p, name) in enumerate(zip(places, names))
    ]
    return found.select(*by, "n", *quantiles)


def running_total(df: DataFrame, order: Sequence[str], value: str, name: str = "running_before") -> DataFrame:
    """Add the sum of ``value`` over all rows strictly before each row in ``order`` (a total order).

    Rows are range-partitioned and sorted; each task adds up its own range
    with pandas, and ranges are chained by broadcasting one subtotal per
    range.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order]
    # checkpointed so the per-range sums and the subtotals read the same ranges
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    schema = StructType(ranged.schema.fields + [StructField("__local", DoubleType())])

    def local_sums(batches):
        carry: dict[int, float] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            v = pdf[value].astype("float64").fillna(0.0)
            pid = int(pdf["__pid"].iloc[0])
            start = carry.get(pid, 0.0)
            before = v.cumsum() - v + start
            carry[pid] = start + float(v.sum())
            yield pdf.assign(__local=before.values)

    local = ranged.mapInPandas(local_sums, schema)
    totals = ranged.groupBy("__pid").agg(F.sum(F.col(value).cast("double")).alias("__t"))
    offsets = totals.select(
        "__pid",
        F.coalesce(F.sum("__t").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias(
            "__off"
        ),
    )
    return (
        local.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__off") + F.col("__local"))
        .drop("__pid", "__local", "__off")
    )


def mid_ranks(counts: DataFrame, value: str, count: str = "t", by: Sequence[str] = ()) -> DataFrame:
    """Mid-rank of each distinct value from a table of value counts (optionally within groups).

    ``counts`` holds one row per (``by``, ``value``) with ``count`` tied
    copies; the mid-rank is the number of values before it plus (t + 1) / 2.
    """
    by = list(by)
    with_before = running_total(counts, [*by, value], count, "__before_all")
    if by:
        starts = with_before.groupBy(*by).agg(F.min("__before_all").alias("__group_start"))
        with_before = with_before.join(starts, by).withColumn(
            "__before_all", F.col("__before_all") - F.col("__group_start")
        ).drop("__group_start")
    return with_before.withColumn("mid_rank", F.col("__before_all") + (F.col(count) + 1) / 2.0).drop("__before_all")


def numbered_within(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "i") -> DataFrame:
    """1-based position of each row within its group in ``order`` without a per-group window.

    Rows that tie are told apart by a generated id, so copies of a common
    value spread over several ranges.
    """
    by = list(by)
    told_apart = df.withColumn("__tie", F.monotonically_increasing_id())
    numbered = global_row_number(told_apart, [*by, *order, "__tie"], name="__g").drop("__tie")
    if not by:
        return numbered.withColumnRenamed("__g", name)
    starts = numbered.groupBy(*by).agg(F.min("__g").alias("__s"))
    return numbered.join(starts, by).withColumn(name, F.col("__g") - F.col("__s") + 1).drop("__g", "__s")
