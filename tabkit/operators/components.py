"""Connected groups of linked rows, found without walking the links one by one.

Links are rearranged in alternating steps until each row points straight at the
smallest of its group: first every row hands its smallest neighbour to its
larger ones, then to its smaller ones.  The number of steps grows with the
logarithm of a chain's length.  Only minima and joins are used, so a row with very
many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.session import ensure_checkpoint_dir


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("at", "other")
    least = both.groupBy("at").agg(F.min("other").alias("low")).select("at", F.least("at", "low").alias("low"))
    return both.where("other > at").join(least, "at").select(F.col("other").alias("high"), "low").distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select("low", "least")
    return others.union(least).toDF("high", "low").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and its ``group``, the smallest member it is linked with over any chain of links.

    ``links`` has two columns of one type.  Links with a missing end and links of a row with itself add nothing;
    rows that are smallest themselves, or have no links, aren't listed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return links.toDF("member", "group")
        seen = state
        links = _to_smaller(_to_larger(links)).checkpoint()
