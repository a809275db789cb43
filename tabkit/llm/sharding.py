"""Shards of near equal bytes by sampled splitters."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.llm.store import Scratch
from tabkit.sources.tables import read_table


def weighted_splitters(keys: np.ndarray, weights: np.ndarray, parts: int) -> np.ndarray:
    """The distinct keys that cut a weighted sample into ``parts`` of equal weight."""
    order = np.argsort(keys, kind="stable")
    if not len(order):
        return np.empty(0, dtype=np.int64)
    reached = np.cumsum(weights[order])
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, parts) / parts)
    return np.unique(keys[order][cuts])


def deal(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Each piece's shard: the largest piece left goes to the emptiest shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for piece, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        filled, shard = heapq.heappop(heap)
        out[piece] = shard
        heapq.heappush(heap, (filled + size, shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 8, ranges: int = 64, draws: int = 16) -> DataFrame:
    """Put all ``docs`` (``doc_id``, ``text``) into ``shards`` of near equal bytes.

    The key is a hash of the text, so equal texts lie together.  Rows are drawn
    with a chance in proportion to their size, about ``draws`` for each of
    ``ranges`` ranges a shard; the sample's quantiles are the splitters.  Ranges
    that hold more than twice their share are subdivided by key.  A text whose
    copies alone exceed a range's share is subdivided by doc_id; there are
    fewer such texts than ranges.  Measured ranges are then dealt to the shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law``
    ("bytes"), ``shard``, ``slot`` (the row's place in its shard, from 0) and
    ``grown_shard`` (missing: another shard would move rows of all).  A missing
    text counts as empty.  Repeated rows keep a slot each.  Other columns are
    ignored.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = scratch.keep(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")),
        "rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1.0, total / (shards * ranges))
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    step = share / draws
    sample = rows.where(chance * step < F.col("size")).select("key", F.greatest("size", F.lit(step)).alias("weight")).toPandas()
    splitters = weighted_splitters(sample["key"].to_numpy(np.int64), sample["weight"].to_numpy(float), shards * ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="left").astype(np.int32))

    copies = rows.groupBy("key").agg(F.sum("size").alias("copied")).where(F.col("copied") > share)
    ranged = rows.join(F.broadcast(copies), "key", "left").withColumn(
        "range", F.when(F.col("copied").isNull(), range_of("key")).otherwise(-1)
    )
    held = ranged.where("copied is null").groupBy("range").agg(F.sum("size").alias("held"))
    cut = F.ceil(F.coalesce("copied", F.when(F.col("held") > 2 * share, F.col("held")), F.lit(1)) / share)
    by = F.when(F.col("copied").isNull(), F.xxhash64("key", F.lit(2))).otherwise(F.xxhash64("doc_id", F.lit(2)))
    pieces = scratch.keep(
        ranged.join(F.broadcast(held), "range", "left").withColumn(
            "piece", F.xxhash64("range", F.when(F.col("copied").isNotNull(), F.col("key")), F.pmod(by, cut))
        ).select("doc_id", "size", "text_crc32", "key", "piece"),
        "pieces",
    )
    measured = pieces.groupBy("piece").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    shard_of = deal({r["piece"]: r["size"] for r in measured}, shards)
    places, next_slot = [], [0] * shards
    for r in sorted(measured, key=lambda r: r["piece"]):
        shard = shard_of[r["piece"]]
        places.append((r["piece"], shard, next_slot[shard]))
        next_slot[shard] += r["rows"]
    placed = docs.sparkSession.createDataFrame(places, "piece long, shard int, first long")
    inside = F.row_number().over(Window.partitionBy("piece").orderBy("key", "doc_id")) - 1
    return (
        pieces.withColumn("inside", inside)
        .join(F.broadcast(placed), "piece")
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("first") + F.col("inside")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards."""
    return shard_documents(read_table(spark, folder, "documents"))
