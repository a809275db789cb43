"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.store import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``node`` and ``label``, the smallest node reachable, for every node in ``links`` (``a``, ``b``).

    Each step gives a node the smallest label among itself and its
    neighbours, then the label of that label, so long chains halve.  All
    steps are joins and minima that combine before the shuffle; a node with
    many neighbours needs no group of its own.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = scratch.keep(both, f"{name}-links")
    labels = scratch.keep(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), f"{name}-0"
    )
    step = 0
    while True:
        step += 1
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        met = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = scratch.keep(
            met.join(jump, "label").select("node", F.least("label", "next").alias("label"), (F.least("label", "next") != F.col("old")).alias("moved")),
            f"{name}-{step}",
        )
        scratch.drop(f"{name}-{step - 1}")
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            scratch.drop(f"{name}-links")
            return labels
