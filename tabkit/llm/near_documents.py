"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.llm.links import components
from tabkit.llm.store import Scratch, unused
from tabkit.llm.words import band_keys, circulant_signature, shingle_set
from tabkit.sources.tables import read_table


def _digest(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a shingle set: equal sets, and in practice only those, share it."""
    if not len(shingles):
        return None
    mixed = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return int((mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64))


def _sketch(batches: Iterator[pd.DataFrame], width: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, nodes, keys = [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text, width)
            sizes.append(len(shingles))
            nodes.append(_digest(shingles))
            keys.append(band_keys(circulant_signature(shingles, bands * rows), rows).view(np.int64) if len(shingles) else [])
        yield pd.DataFrame(
            {"doc_id": batch["doc_id"], "row": batch["row"], "n_shingles": sizes, "node": pd.array(nodes, dtype="Int64"), "keys": keys}
        )


def _sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text, width) for text in batch["text"]]
        yield pd.DataFrame({"node": pd.array([_digest(s) for s in sets], dtype="Int64"), "shingles": [s.view(np.int64) for s in sets]})


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
        .where(F.expr(f"100L * shared >= {percent}L * (total - shared)"))
        .select("a", "b")
    )


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which each set must meet any set similar to it, with their positions.

    With the rarest shingles first, two similar sets share one among the first
    few of each.  Shingles of one set alone can't be shared, so they only move
    the others back.
    """
    each = sets.select("node", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
    by_rarity = Window.partitionBy("node").orderBy("spread", "shingle")
    in_set = Window.partitionBy("node")
    return (
        each.join(spread, "shingle")
        .withColumn("position", F.col("n") - F.count(F.lit(1)).over(in_set) + F.row_number().over(by_rarity) - 1)
        .where(F.expr(f"100L * (n - position) >= {percent}L * n"))
        .select("shingle", "node", "label", "n", "position")
    )


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, bands: int = 30, rows: int = 4
) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``): its shingle count and its group of near copies.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links, itself included), ``kept`` (it is that document),
    ``row`` (a hash of doc_id and text) and ``chosen`` (true for just one ``row``
    of each group).

    Two documents are linked when their sets of ``width``-word shingles overlap
    by ``percent`` of their union; sets are compared in full.  Equal sets
    collapse first.  Each crowded band bucket compares its members with one
    central member only, which joins large groups of copies in linear work.  Members of
    buckets that still hold several groups meet again through their rarest
    shingles, which finds every further link among them.  At the threshold a
    pair shares no bucket with a probability of 1e-5 with the default bands.

    Missing and empty texts have no shingles and no links.  Rows that repeat a
    doc_id count as documents of their own.  Missing ids stay missing; a group
    takes its smallest id that isn't.  Other columns of ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-documents")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    sketched = scratch.keep(
        texts.mapInPandas(
            lambda batches: _sketch(batches, width, bands, rows), "doc_id long, row long, n_shingles long, node long, keys array<long>"
        ),
        "sketched",
    )
    smallest = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = scratch.keep(
        sketched.where("node is not null").groupBy("node").agg(F.min(smallest).alias("first"), F.any_value("keys").alias("keys")),
        "classes",
    )
    members = classes.select("node", F.col("first.row").alias("row"), F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = scratch.keep(members.join(sizes, "key"), "met")
    # an original shares more buckets with its copies than they do with each other
    central = met.groupBy("node").agg(F.sum("size").alias("central"))
    ranked = met.select("key", "node", "row").join(central, "node")
    pivots = ranked.groupBy("key").agg(F.max(F.struct("central", "node")).alias("top")).select("key", F.col("top.node").alias("pivot"))
    crowded = scratch.keep(met.select("key", "node", "row").join(pivots, "key"), "crowded")

    candidates = texts.join(crowded.select("row").distinct(), "row", "left_semi")
    sets = scratch.keep(
        candidates.mapInPandas(lambda batches: _sets(batches, width), "node long, shingles array<long>")
        .where("node is not null")
        .dropDuplicates(["node"]),
        "sets",
    )
    stars = crowded.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = scratch.keep(_verified(stars, sets, percent), "star-links")
    labels = components(links, scratch, "star-groups")

    own = F.coalesce("label", "node").alias("label")
    labelled = scratch.keep(crowded.join(labels, "node", "left").select("key", "node", own), "labelled")
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_nodes = labelled.join(mixed.select("key"), "key", "left_semi").select("node", "label").distinct()
    prefixes = scratch.keep(_rare_prefixes(sets.join(open_nodes, "node"), percent), "prefixes")
    x, y = prefixes.alias("x"), prefixes.alias("y")
    # as many shared shingles as the two sizes ask for must still fit behind the shared position
    fits = f"{100 + percent}L * least(x.n - x.position, y.n - y.position) >= {percent}L * (x.n + y.n)"
    further = (
        x.join(y, F.expr(f"x.shingle = y.shingle and x.node < y.node and x.label <> y.label and {fits}"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    more = scratch.keep(_verified(further, sets, percent), "further-links")
    labels = components(links.union(more), scratch, "all-groups")

    named = labels.join(classes.select("node", "first"), "node")
    groups = named.groupBy("label").agg(F.min("first").alias("group"))
    grouped = scratch.keep(
        classes.select("node", "first")
        .join(named.join(groups, "label").select("node", "group"), "node", "left")
        .select("node", F.coalesce("group", "first").alias("group")),
        "grouped",
    )
    for table in ("classes", "met", "crowded", "sets", "star-links", "labelled", "prefixes", "further-links"):
        scratch.drop(table)
    return (
        sketched.select("doc_id", "row", "n_shingles", "node")
        .join(grouped, "node", "left")
        .withColumn("component_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("group.doc_id")))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        .withColumn("chosen", F.coalesce(F.col("row") == F.col("group.row"), F.lit(True)))
        .select("doc_id", "n_shingles", "component_id", "kept", "row", "chosen")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: one document of each group stays, with all its columns.

    Rows that repeat both doc_id and text count as one document.
    """
    row = unused(docs, "row")
    chosen = near_duplicate_groups(docs).where("chosen").select(F.col("row").alias(row)).distinct()
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    return keyed.join(chosen, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
