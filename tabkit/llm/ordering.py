"""Running totals over a global order, without one task holding a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.llm.store import Scratch


def running_total(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str, scratch: Scratch
) -> DataFrame:
    """``df`` with column ``name``: the sum of ``value`` up to and with each row of its ``group`` in ``order``.

    Rows are range-partitioned on group and order, so a large group spans many
    ranges; each range adds the sum of its group's earlier ranges.  Group
    columns must not be missing.
    """
    keys = [*group, *order]
    ranged = scratch.keep(df.repartitionByRange(*keys).withColumn("__range", F.spark_partition_id()), f"{name}-ranges")
    sums = ranged.groupBy("__range", *group).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("__range", *group, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("__inside", F.sum(value).over(inside))
        .join(before, ["__range", *group])
        .withColumn(name, F.col("__before") + F.col("__inside"))
        .drop("__range", "__before", "__inside")
    )
