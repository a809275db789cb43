"""Benchmark passages in a corpus: phrase and proximity search over a positional inverted index.

DataFrame functions only; no Python runs in tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.llm.store import Scratch
from tabkit.sources.tables import read_table

#: What separates words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 500_000  # up to so many rows of a few numbers each go to every executor
END = "\n"  # stands behind the last word of each text; no word equals it


def text_words(text: str) -> Column:
    """The words of a text in order, with A-Z in lower case; none for a missing text."""
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, SEPARATORS), "")


def item_phrases(items: DataFrame, width: int) -> DataFrame:
    """``item_id`` and ``phrase``, an array of words: each run of ``width`` words, or all of a shorter item."""
    listed = items.select("item_id", text_words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return listed.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, width))).alias("phrase")).distinct()


def build_index(docs: DataFrame, terms: DataFrame, scratch: Scratch) -> DataFrame:
    """The postings of ``terms`` (``word``, ``term``) in all ``docs`` (``doc_id``, ``text``): ``term``, ``row``, ``place``.

    Each task writes the postings of its documents sorted by term, so a later
    search for some terms skips the others' part of every file.  ``row``
    numbers the documents' rows.  The posting of ``END`` gives a row's number
    of words as its place, and is the only one to hold ``doc_id``.
    """
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    placed = numbered.select("doc_id", "row", F.posexplode(F.concat(text_words("text"), F.array(F.lit(END)))).alias("place", "word"))
    found = placed.join(F.broadcast(terms) if _is_small(terms) else terms, "word").select("term", "row", "place", F.when(F.col("word") == END, F.col("doc_id")).alias("doc_id"))
    return scratch.keep(found.sortWithinPartitions("term"), "postings")


def _is_small(df: DataFrame) -> bool:
    return df.count() <= BROADCAST_ROWS


def find_phrases(index: DataFrame, phrases: DataFrame, scratch: Scratch, slack: int = 0) -> DataFrame:
    """Where ``phrases`` (``phrase_id``, ``place``, ``term``: one row a word) stand in the indexed texts.

    Returns ``phrase_id``, ``row``, ``start`` and ``exact``.  The list of a
    phrase's rarest term proposes where it may start.  The list of the next
    rarest, moved by its place in the phrase, is intersected with these; what
    is left is looked up in the lists of all other terms.  With ``slack``,
    each word may stand that many places off its own, measured from the rarest
    one, so phrases with a word put in, left out or moved are found too.
    """
    spread = index.groupBy("term").agg(F.count(F.lit(1)).alias("spread"))
    by_rarity = Window.partitionBy("phrase_id").orderBy("spread", "term", "place")
    in_phrase = Window.partitionBy("phrase_id")
    plan = scratch.keep(
        phrases.join(spread, "term", "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .withColumn("known", F.count("spread").over(in_phrase) == F.count(F.lit(1)).over(in_phrase))
        .where("known")
        .select("phrase_id", "term", F.col("place").alias("offset"), "rank"),
        "search-plan",
    )
    # the postings are many: they stay where they are unless the searched phrases are too many to send around
    send = F.broadcast if _is_small(plan) else lambda df: df
    postings = index.select("term", "row", "place")
    starts = scratch.keep(
        postings.join(send(plan.where("rank = 1")), "term").select(
            "phrase_id", "row", (F.col("place") - F.col("offset")).alias("start"), F.lit(True).alias("exact")
        ),
        "starts-1",
    )
    # places in blocks: a word and its slack lie in one block or two neighbours
    span = 2 * slack + 1
    block = lambda place: F.floor(place / span).cast("int")
    blocks = postings.withColumn("block", block(F.col("place")))
    due = F.col("start") + F.col("offset")
    for step, ranks in ((2, "rank = 2"), (3, "rank > 2")):
        asked = plan.where(ranks)
        probes = starts.join(send(asked), "phrase_id").select(
            "phrase_id", "row", "start", "offset", "term", F.explode(F.array_distinct(F.array(block(due - slack), block(due + slack)))).alias("block")
        )
        # only the lists asked for take part in the join, and only the documents left, if these are few
        part = blocks.join(send(asked.select("term").distinct()), "term", "left_semi")
        left = starts.select("row").distinct()
        if _is_small(left):
            part = part.join(F.broadcast(left), "row", "left_semi")
        hits = (
            probes.join(part, ["term", "row", "block"])
            .where(F.abs(F.col("place") - due) <= slack)
            .groupBy("phrase_id", "row", "start")
            .agg(F.size(F.collect_set("offset")).alias("near"), F.count_if(F.col("place") == due).alias("in_place"))
        )
        # a phrase of one or two words has none left to ask for
        kept = (
            starts.join(send(asked.groupBy("phrase_id").agg(F.count(F.lit(1)).alias("asked"))), "phrase_id", "left")
            .join(hits, ["phrase_id", "row", "start"], "left")
            .where("asked is null or asked = near")
            .select("phrase_id", "row", "start", (F.col("exact") & (F.col("asked").isNull() | (F.col("asked") == F.col("in_place")))).alias("exact"))
        )
        starts = scratch.keep(kept, f"starts-{step}")
        scratch.drop(f"starts-{step - 1}")
    return starts


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 2) -> DataFrame:
    """What each row of ``docs`` (``doc_id``, ``text``) repeats of the benchmark ``items`` (``item_id``, ``text``).

    An item is searched as all its runs of ``width`` words; one of fewer words
    as a whole.  Returns, for each row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any exact match), ``items`` (ids of the items with
    one, as sorted strings) and ``near_items`` (the same for matches in which
    words stand up to ``slack`` places off; exact ones included).

    Missing texts and texts without words have no words and match nothing.
    Repeated rows and ids are each returned.  Rows of one ``item_id`` count as one item;
    items without an id are found as hits but not listed.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "phrase-index")
    phrases = scratch.keep(
        item_phrases(items, width)
        .groupBy("phrase")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("phrase_id", F.monotonically_increasing_id()),
        "phrases",
    )
    words = phrases.select("phrase_id", F.posexplode("phrase").alias("place", "word"))
    distinct_words = words.select("word").union(docs.sparkSession.range(1).select(F.lit(END))).distinct()
    terms = scratch.keep(distinct_words.withColumn("term", F.monotonically_increasing_id()), "terms")
    index = build_index(docs, terms, scratch)
    found = find_phrases(index, words.join(terms, "word").select("phrase_id", "place", "term"), scratch, slack)
    matches = found.join(phrases.select("phrase_id", "items", F.size("phrase").alias("size")), "phrase_id")
    hit = (
        matches.where("exact")
        .select("row", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place"))
        .distinct()
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("n_hit"))
    )
    named = (
        matches.select("row", "exact", F.explode("items").alias("item"))
        .groupBy("row", "item")
        .agg(F.max("exact").alias("exact"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"), F.sort_array(F.collect_list("item")).alias("near_items"))
    )
    ends = index.join(F.broadcast(terms.where(F.col("word") == END)), "term").select("row", "doc_id", F.col("place").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (
        ends.join(hit, "row", "left")
        .join(named, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: hit words, and a digest of the items they come from."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


#: The exact part of ``document_contamination`` by comparing every run of words with every phrase.
CONTAMINATION_SQL = """
WITH cut AS (
    SELECT 'd' AS kind, doc_id AS id, row_number() OVER () AS row, text FROM documents
    UNION ALL SELECT 'i', item_id, NULL, text FROM benchmark
), listed AS (
    SELECT kind, id, row, list_filter(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'), lambda w: w <> '') AS words FROM cut
), phrases AS (
    SELECT DISTINCT item, array_to_string(words[s:s + least(len(words), 10) - 1], ' ') AS phrase, least(len(words), 10) AS size
    FROM (SELECT id AS item, words, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS s FROM listed WHERE kind = 'i' AND len(words) > 0)
), runs AS (
    SELECT row, s, size, array_to_string(words[s:s + size - 1], ' ') AS phrase
    FROM (SELECT row, words, size, unnest(range(1, len(words) - size + 2)) AS s
          FROM listed, (SELECT DISTINCT size FROM phrases) WHERE kind = 'd')
), matches AS (
    SELECT row, s, runs.size, item FROM runs JOIN phrases USING (phrase)
), hit AS (
    SELECT row, count(DISTINCT place) AS n_hit FROM (SELECT row, unnest(range(s, s + size)) AS place FROM matches) GROUP BY row
), named AS (
    SELECT row, count(*) AS n_items, string_agg(item, ',' ORDER BY item) AS items
    FROM (SELECT DISTINCT row, item::VARCHAR AS item FROM matches WHERE item IS NOT NULL) GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM listed LEFT JOIN hit USING (row) LEFT JOIN named USING (row) WHERE kind = 'd'
"""
