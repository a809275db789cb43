"""Row-level operators: keep one row per key, number rows, pick group leaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.session import ensure_checkpoint_dir


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order`` (a total order makes it deterministic).

    Written as a ``row_number() == 1`` filter so the planner applies a
    per-partition group limit before the shuffle: only each partition's best
    candidate per key crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def total_order(df: DataFrame, first: Sequence[Column], skip: Sequence[str] = ()) -> list[Column]:
    """``first`` followed by every remaining column ascending with NULLs last: a full tie-break."""
    named = set(skip)
    return list(first) + [F.col(c).asc_nulls_last() for c in df.columns if c not in named]


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """All rows whose ``value`` equals the maximum of their group (ties kept, NULLs never lead)."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("__rk", F.rank().over(w))
        .where(F.col("__rk") == 1)
        .drop("__rk")
    )


def global_row_number(df: DataFrame, order: Sequence[str], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N without gaps in ``order`` (which must be a total order).

    A window with no partition would move every row into one task.  Instead
    the rows are range-partitioned on the order, sorted inside each range,
    counted per range, and each range adds the broadcast count of the ranges
    before it.  The offsets table has one row per range, so the broadcast is
    bounded by the partition count, not by the data.

    The ranged rows are checkpointed once, so the counts and the numbering
    read the very same ranges even if a task is retried or the range
    boundaries would be sampled again.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order]
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id is (partition index << 33) + position in the partition
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("__pid", "__offset")
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + local + 1).cast("bigint"))
        .drop("__pid", "__mid", "__offset")
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a take-ordered: each partition keeps its
    own top ``n`` and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))
