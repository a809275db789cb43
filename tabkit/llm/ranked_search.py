"""Best documents for each of a set of queries, by summed short posting lists and skipping over long ones."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.llm.phrase_index import text_words
from tabkit.llm.store import Scratch
from tabkit.sources.tables import read_table

BLOCK_TERMS = 200_000  # terms of the queries searched at once, all in each task's memory
STEP = 2048  # documents between two looks at the score to beat
NO_ID = 2**63 - 1  # stands for a missing doc_id, so that it comes last
_UPPER = range(ord("A"), ord("Z") + 1)
#: Byte by byte: A-Z to lower case, all other ASCII but digits and letters to a space.
_FOLD = bytes(b + 32 if b in _UPPER else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Postings:
    """The postings of known terms in a batch of texts, by term, then document."""

    def __init__(self, texts: pd.Series, terms: dict[bytes, int]) -> None:
        found, self.lengths = [], []
        for text in texts:
            tokens = text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []
            self.lengths.append(len(tokens))
            numbers = np.fromiter(map(terms.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
            found.append(np.unique(numbers[numbers >= 0], return_counts=True))
        of_doc = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        of_term = np.concatenate([f[0] for f in found]) if found else np.empty(0, dtype=np.int64)
        order = np.argsort(of_term, kind="stable")
        self.docs = of_doc[order]
        self.counts = np.concatenate([f[1] for f in found])[order] if found else of_term
        self.starts = np.searchsorted(of_term[order], np.arange(len(terms) + 1))


def _count(batches: Iterator[pd.DataFrame], terms: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Partial sums: documents for each term, then documents with any term and their words."""
    totals = np.zeros(len(terms) + 2, dtype=np.int64)
    for batch in batches:
        postings = Postings(batch["text"], terms)
        totals[:-2] += np.diff(postings.starts)
        totals[-2:] += (np.count_nonzero(postings.lengths), sum(postings.lengths))
    yield pd.DataFrame({"term": np.arange(len(totals)), "total": totals})


class Best:
    """The best ``size`` documents of one query so far; ``bar`` is the score that another needs at least."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.ids = self.scores = np.empty(0, dtype=np.int64)
        self.bar = 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.bar
        if not good.any():
            return
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.size:
            self.bar = int(self.scores[-1])


def _summed(docs: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document once, in order, with the sum of its parts."""
    if not len(docs):
        return docs, parts
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return docs[first], np.add.reduceat(parts[order], first)


def search_lists(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with the documents in ``lists`` (documents in order, parts of their scores).

    Term at a time, the short lists are summed into accumulators.  These then
    act as one more list beside the long ones, with the largest sum as its
    bound, while documents are scored in order: lists whose bounds together
    stay below the bar propose no documents and are only looked up for those
    that the other lists propose and that can still reach the bar.
    """
    short = len(ids) // 16
    few = [entry for entry in lists if len(entry[0]) <= short]
    lists = [entry for entry in lists if len(entry[0]) > short]
    if few:
        lists.append(_summed(np.concatenate([d for d, _ in few]), np.concatenate([p for _, p in few])))
        sums = lists[-1][1]
        if len(sums) >= best.size:  # so many documents score this much from their short lists alone
            best.bar = max(best.bar, int(np.partition(sums, -best.size)[-best.size]))
    lists.sort(key=lambda entry: int(entry[1].max()))
    reach = np.cumsum([int(parts.max()) for _, parts in lists])
    steps = [np.searchsorted(docs, np.arange(0, len(ids) + STEP, STEP)) for docs, _ in lists]
    for step in range(-(-len(ids) // STEP)):
        looked_up = int(np.searchsorted(reach, best.bar))  # their bounds' sum is below the bar
        spans = [slice(at[step], at[step + 1]) for at in steps]
        proposing = range(looked_up, len(lists))
        if not proposing:
            return
        docs, scores = _summed(*(np.concatenate([lists[i][part][spans[i]] for i in proposing]) for part in (0, 1)))
        for i in range(looked_up - 1, -1, -1):
            able = scores + reach[i] >= best.bar
            docs, scores = docs[able], scores[able]
            if not len(docs):
                break
            there, parts = (values[spans[i]] for values in lists[i])
            if len(there):
                at = np.minimum(np.searchsorted(there, docs), len(there) - 1)
                scores = scores + np.where(there[at] == docs, parts[at], 0)
        best.add(ids[docs], scores)


def _search(
    batches: Iterator[pd.DataFrame], terms: dict[bytes, int], queries: list[list[int]], weights: np.ndarray, n_docs: int, n_words: int, size: int
) -> Iterator[pd.DataFrame]:
    best = [Best(size) for _ in queries]
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        postings = Postings(batch["text"], terms)
        share = np.array([50 + 50 * length * n_docs // n_words for length in postings.lengths], dtype=np.int64)
        counts = postings.counts
        parts = np.repeat(weights, np.diff(postings.starts)) * (1_000_000_000 * counts // (1000 * counts + 20 * share[postings.docs]))
        spans = [slice(a, b) for a, b in zip(postings.starts[:-1], postings.starts[1:])]
        for query, top in zip(queries, best):
            lists = [(postings.docs[spans[t]], parts[spans[t]]) for t in query if spans[t].stop > spans[t].start]
            if lists:
                search_lists(lists, ids, top)
    for number, top in enumerate(best):
        if len(top.ids):
            yield pd.DataFrame({"query": number, "doc_id": top.ids, "score": top.scores})


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in blocks of about ``BLOCK_TERMS`` terms."""
    block, held = [], 0
    for row in queries.toLocalIterator():
        if block and held + len(row.terms) > BLOCK_TERMS:
            yield block
            block, held = [], 0
        block.append(row)
        held += len(row.terms)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, size: int = 50) -> DataFrame:
    """The ``size`` best of all ``docs`` (``doc_id`` long, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, a BM25 in
    whole numbers: a term adds its weight, the rounded logarithm of its rarity,
    times its saturated count, which long documents need more of.  Equal scores
    rank by doc_id, missing ids last.  Documents without a positive score are left out.

    Documents are read twice: for the terms' rarity, then for the search, in
    which each task keeps its best for each query.  Only these are shuffled.
    Queries pass through in blocks of a bounded number of terms.

    Texts that are missing or hold no terms match nothing and count for
    nothing.  Repeated rows of ``docs`` rank each by itself; rows of one
    ``item_id`` form one query.  Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ranked-search")
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    queries = (
        items.select("item_id", F.explode(text_words("text")).alias("term"))
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_set("term")).alias("terms"))
    )
    found = None
    for number, block in enumerate(_blocks(scratch.keep(queries, "queries"))):
        terms = {t: i for i, t in enumerate(sorted({t.encode() for row in block for t in row.terms}))}
        asked = [[terms[t.encode()] for t in row.terms] for row in block]
        counted = texts.select("text").mapInPandas(lambda batches: _count(batches, terms), "term int, total long")
        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for row in counted.groupBy("term").agg(F.sum("total").alias("total")).collect():
            totals[row.term] = row.total
        n_docs, n_words = map(int, totals[-2:])
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in totals[:-2]], dtype=np.int64)
        ranked = texts.mapInPandas(
            lambda batches: _search(batches, terms, asked, weights, n_docs, n_words, size), "query int, doc_id long, score long"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = scratch.keep(
            top.join(names, "query").select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID}L)").alias("doc_id"), "score"), f"ranked-{number}"
        )
        found = part if found is None else found.union(part)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: ``benchmark_neighbours`` by scoring every document that shares a term with an item.
NEIGHBOURS_SQL = r"""
WITH words AS (
    SELECT row_number() OVER () AS row, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), tallied AS (
    SELECT row, doc_id, term, count(*) AS tf FROM words GROUP BY row, doc_id, term
), counts AS (
    SELECT *, (sum(tf) OVER (PARTITION BY row))::BIGINT AS n FROM tallied
), corpus AS (
    SELECT count(DISTINCT row) AS docs, sum(tf)::BIGINT AS total FROM counts
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT AS w
    FROM (SELECT term, count(*) AS df FROM counts GROUP BY term), corpus
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, row, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // total))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term), corpus GROUP BY item_id, row, doc_id
), ranked AS (
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
    FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 50
"""
