"""Mix sources to target weights by weighted fair queueing over a token budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.llm.ordering import running_total
from tabkit.llm.store import Scratch, unused
from tabkit.llm.words import WORD_PATTERN
from tabkit.sources.tables import read_table


def source_targets(sizes: DataFrame, most_passes: int = 3) -> DataFrame:
    """``sizes`` (``source``, ``source_size``, ``weight``) with ``target``: each source's share of all sizes.

    Shares follow the weights.  No source gives more than ``most_passes``
    times its size; what it can't give goes to the others by their weights.
    In the order of limit over weight, the sources at their limit come first,
    so running sums over one row per source find them all at once.
    """
    limit = F.col("source_size") * most_passes
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    earlier, everything = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    ranked = sizes.withColumn("limit", limit).withColumn("level", left / left_weight)
    full = F.col("limit") <= F.col("level") * F.col("weight")
    return (
        ranked.withColumn("open_level", F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everything))
        .withColumn("target", F.when(full, F.col("limit").cast("double")).otherwise(F.col("open_level.level") * F.col("weight")))
        .drop("limit", "level", "open_level")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3, seed: int = 17) -> DataFrame:
    """How many words a mix of all ``docs`` (``doc_id``, ``source``, ``text``) takes from each document.

    The mix is as long as all documents together.  Sources in code point order,
    missing last, get the ``weights`` in turn.  Every source is shuffled and
    read up to ``most_passes`` times.  A reading's virtual finish time is its
    source's words so far over the source's target; readings are taken in
    that order, over all sources, until the mix is full.  Each source so ends
    within a document of its target.

    Returns ``doc_id``, ``source``, ``document`` (a hash of id and text),
    ``size`` (words), ``source_size``, ``target`` (of its source), ``copies``
    (readings taken) and ``taken`` (words taken).  Missing and empty texts have size 0 and are never taken.
    The order depends on ids, sizes and ``seed`` alone, so reruns agree.
    Repeated rows are documents of their own.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.keep(
        docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("document"), F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")),
        "sized",
    )
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("turn", turn).withColumn("weight", weight)
    targets = scratch.keep(source_targets(sources, most_passes), "targets").withColumnRenamed("source", "name")

    known = sized.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    shuffled = known.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    queued = scratch.keep(
        running_total(shuffled, ["turn"], ["draw", "doc_id", "size"], "size", "served", scratch).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "queued",
    )
    readings = (
        queued.where("size > 0")
        .withColumn("reading", F.explode(F.expr(f"sequence(0, cast(least(ceil(target / source_size), {most_passes}) as int) - 1)")))
        .withColumn("finish", (F.col("reading") * F.col("source_size") + F.col("served")) / F.col("target"))
        .select("row", "size", "finish", "draw")
    )
    budget = targets.agg(F.sum("source_size").alias("budget"))
    taken = (
        running_total(readings, [], ["finish", "draw", "row"], "size", "filled", scratch)
        .join(F.broadcast(budget), F.col("filled") <= F.col("budget"))
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    copies = F.coalesce("copies", F.lit(0))
    return queued.join(taken, "row", "left").select(
        "doc_id", "source", "document", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def build_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each of ``docs``, with all its columns, as often as the mix reads it."""
    own = unused(docs, "mix")
    document, copies = f"{own}_document", f"{own}_copies"
    wanted = mix_sources(docs).groupBy(F.col("document").alias(document)).agg(F.sum("copies").cast("int").alias(copies))
    return (
        docs.withColumn(document, F.xxhash64("doc_id", "text"))
        .join(wanted.where(F.col(copies) > 0), document)
        .dropDuplicates([document])
        .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_sources(read_table(spark, folder, "documents"))
