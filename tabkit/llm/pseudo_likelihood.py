"""Score documents by masked pseudo-likelihood: every word predicted from the words on both sides."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.store import Scratch
from tabkit.llm.words import word_hashes, words
from tabkit.sources.tables import read_table

CLASSES = 128
REACH = 3  # words on each side
WIDTH = 32  # numbers a vector; the last of a hidden vector is 1, so output vectors end in their bias
STEP = 8192  # words a training step
SHARE = 1 << 22  # words a training task
BLOCK = 128  # vectors a row when tasks hand in theirs
RATE = 0.05


class Vocabulary(NamedTuple):
    """Units, which the network predicts, sorted by frequency and cut into classes.

    Each frequent word is a unit.  All other words are dealt to further units by
    their hash; ``rest_shares`` is the logarithmic share that a word that occurs
    once has of such a unit.
    """

    hashes: np.ndarray
    units: np.ndarray
    rest_units: np.ndarray
    rest_shares: np.ndarray
    counts: np.ndarray
    starts: np.ndarray  # each class's first unit, and the number of units

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Units of the text's words, the words' shares of them, and the rare words."""
        found = word_hashes(words(text)).view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        known = self.hashes[at] == found if len(self.hashes) else np.zeros(len(found), dtype=bool)
        units, shares, rare = np.empty(len(found), np.int32), np.zeros(len(found)), found[~known]
        units[known] = self.units[at[known]]
        units[~known] = self.rest_units[rare % len(self.rest_units)]
        shares[~known] = self.rest_shares[rare % len(self.rest_units)]
        return units, shares, rare


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashes, counts = np.unique(
            np.concatenate([np.empty(0, np.uint64), *(word_hashes(words(text)) for text in batch["text"])]), return_counts=True
        )
        yield pd.DataFrame({"word": hashes.view(np.int64), "n": counts})


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n``, how often it occurs, for all words of all ``docs``."""
    return docs.select("text").mapInPandas(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, size: int = 50_000) -> Vocabulary:
    """The ``size`` most frequent words as units, and a quarter as many units for all others.

    A class's width follows the inverse root of its units' frequency, which
    makes the mean number of units to compare least.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(size).toPandas().astype("int64")
    rest = np.zeros(max(1, size // 4), dtype=np.int64)
    dealt = counts.groupBy(F.pmod("word", F.lit(len(rest))).alias("at")).agg(F.sum("n").alias("n")).toPandas().astype("int64")
    rest[dealt["at"]] = dealt["n"]
    np.subtract.at(rest, top["word"].to_numpy() % len(rest), top["n"].to_numpy())
    used = np.flatnonzero(rest)
    held = np.concatenate([top["n"], rest[used]])
    order = np.argsort(-held, kind="stable")
    unit = np.empty(len(held), dtype=np.int32)
    unit[order] = np.arange(len(held))
    reached = np.cumsum(np.sqrt(held[order]))
    classes = (CLASSES * (reached - np.sqrt(held[order])) / (reached[-1] if len(held) else 1)).astype(int)
    by_hash = np.argsort(top["word"].to_numpy())
    rest_units = np.zeros(len(rest), dtype=np.int32)
    rest_units[used] = unit[len(top) :]
    return Vocabulary(
        top["word"].to_numpy()[by_hash], unit[: len(top)][by_hash], rest_units, -np.log(np.maximum(rest, 1)), held[order],
        np.append(np.unique(classes, return_index=True)[1], len(held)),
    )


def _joined(texts: list[np.ndarray], end: int) -> np.ndarray:
    """All texts' units in a row, with as many ends around each as a window reaches."""
    gap = np.full(REACH, end, dtype=np.int32)
    return np.concatenate([gap, *(part for units in texts for part in (units, gap))])


class WindowNetwork:
    """Predicts a unit from the three words on each side: first its class, then the unit within the class.

    ``vectors`` holds, one below the other, the input vectors of all units and of
    a text's end, the weights of the places in a window, and the output vectors
    of classes and of units.  ``spread`` sums each vector's squared slopes; it
    sets the step (Adagrad) and the vector's weight when networks are merged.
    """

    def __init__(self, counts: np.ndarray, starts: np.ndarray, seed: int = 5) -> None:
        self.starts, self.end = starts, len(counts)
        self.class_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        sizes = [len(counts) + 1, 2 * REACH + 1, len(starts) - 1, len(counts)]
        self.vectors = np.zeros((sum(sizes), WIDTH), dtype=np.float32)
        self.spread = np.full(len(self.vectors), 1e-6, dtype=np.float32)
        self.cuts = np.cumsum(sizes)[:-1]
        inputs, places, classes, units = np.split(self.vectors, self.cuts)
        inputs[:] = np.random.default_rng(seed).normal(0, 0.3, inputs.shape)
        places[:] = 1 / (1 + np.abs(np.arange(-REACH, REACH + 1)))[:, None]
        if len(counts):
            classes[:, -1] = np.log(np.add.reduceat(counts, starts[:-1]))
            units[:, -1] = np.log(counts)

    def _move(self, rows: slice | np.ndarray, slopes: np.ndarray) -> None:
        self.spread[rows] += np.einsum("ij,ij->i", slopes, slopes) / WIDTH
        self.vectors[rows] -= slopes * (RATE / np.sqrt(self.spread[rows]))[:, None]

    def _choose(self, hidden: np.ndarray, first: int, last: int, chosen: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Logarithmic chance of the chosen among the output vectors from ``first`` to ``last``, and the slopes at ``hidden``."""
        out, each = self.vectors[first:last], np.arange(len(hidden))
        z = hidden @ out.T
        z -= z.max(axis=1, keepdims=True)
        chance = z[each, chosen]
        np.exp(z, out=z)
        total = z.sum(axis=1)
        chance -= np.log(total)
        if not learn:
            return chance, None
        z /= total[:, None]
        z[each, chosen] -= 1
        back = z @ out
        self._move(slice(first, last), z.T @ hidden)
        return chance, back

    def read(self, window: np.ndarray, learn: bool = False) -> np.ndarray:
        """Logarithmic chance of each unit but the first and last three, 0 for ends; with ``learn``, the network adapts to them."""
        count = len(window) - 2 * REACH
        middle = window[REACH : REACH + count]
        result = np.zeros(count, dtype=np.float32)
        if (middle == self.end).all():
            return result
        places = self.vectors[self.cuts[0] : self.cuts[1]]
        inputs = self.vectors[window]
        beside = [k for k in range(2 * REACH + 1) if k != REACH]
        hidden = np.tanh(sum(inputs[k : k + count] * places[k] for k in beside))
        hidden[:, -1] = 1
        # sorted by unit, so that each class's words lie together
        order = np.argsort(middle, kind="stable")
        order = order[: np.searchsorted(middle[order], self.end)]
        units, sorted_hidden = middle[order], hidden[order]
        classes = self.class_of[units]
        chances, back = self._choose(sorted_hidden, self.cuts[1], self.cuts[2], classes, learn)
        bounds = np.searchsorted(classes, np.arange(len(self.starts)))
        for k in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(self.starts) > 1)):
            rows, first = slice(bounds[k], bounds[k + 1]), self.starts[k]
            at = self.cuts[2] + first
            more, slopes = self._choose(sorted_hidden[rows], at, self.cuts[2] + self.starts[k + 1], units[rows] - first, learn)
            chances[rows] += more
            if learn:
                back[rows] += slopes
        result[order] = chances
        if learn:
            at_sum = np.zeros_like(hidden)
            at_sum[order] = back * (1 - sorted_hidden**2)  # 0 for the constant
            at_inputs, at_places = np.zeros_like(inputs), np.zeros_like(places)
            for k in beside:
                at_inputs[k : k + count] += at_sum * places[k]
                at_places[k] = np.einsum("ij,ij->j", at_sum, inputs[k : k + count])
            by_unit = np.argsort(window, kind="stable")
            seen, firsts = np.unique(window[by_unit], return_index=True)
            self._move(seen, np.add.reduceat(at_inputs[by_unit], firsts))
            self._move(slice(self.cuts[0], self.cuts[1]), at_places)
        return result

    def read_all(self, joined: np.ndarray, step: int = STEP, learn: bool = False) -> np.ndarray:
        """``read`` for texts of any length, ``step`` words at a time."""
        parts = [self.read(joined[i : i + step + 2 * REACH], learn) for i in range(0, len(joined) - 2 * REACH, step)]
        return np.concatenate([np.empty(0, np.float32), *parts])


def _merge(block: pd.DataFrame) -> pd.DataFrame:
    """The mean of the tasks' vectors, by how much each task has learnt about them."""
    weights = np.stack([np.frombuffer(x, np.float32) for x in block["spread"]])[:, :, None]
    vectors = np.stack([np.frombuffer(x, np.float32).reshape(-1, WIDTH) for x in block["vectors"]])
    return pd.DataFrame({"block": block["block"][:1], "vectors": [((vectors * weights).sum(0) / weights.sum(0)).tobytes()]})


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Vectors of a network that has learnt from every word of ``texts``.

    Tasks of some four million words each train a network of their own from
    the same start; their vectors are merged.  Small corpora are read up to 20 times.
    """
    total = int(vocabulary.counts.sum())
    passes = int(np.clip((1 << 21) // max(1, total), 1, 20))
    step = int(np.clip(total // 64, 256, STEP))
    shared = texts.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary(*shared.value)
        network = WindowNetwork(known.counts, known.starts)
        joined = (_joined([known.read(text)[0] for text in batch["text"]], network.end) for batch in batches)
        if passes > 1:
            joined = list(joined) * passes
        for units in joined:
            network.read_all(units, step, learn=True)
        blocks = range(0, len(network.vectors), BLOCK)
        yield pd.DataFrame({
            "block": [i // BLOCK for i in blocks],
            "vectors": [network.vectors[i : i + BLOCK].tobytes() for i in blocks],
            "spread": [network.spread[i : i + BLOCK].tobytes() for i in blocks],
        })

    trained = texts.select("text").coalesce(-(-total // SHARE) or 1).mapInPandas(train, "block int, vectors binary, spread binary")
    merged = trained.groupBy("block").applyInPandas(_merge, "block int, vectors binary").toPandas().sort_values("block")
    return np.frombuffer(b"".join(merged["vectors"]), np.float32).reshape(-1, WIDTH)


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with its pseudo-log-likelihood.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (each word's logarithmic
    chance given three words on each side, summed) and ``per_word`` (its mean).
    The network learns from all documents and predicts each frequent word itself.
    Rarer words share units by their hash; a word's share of its unit comes from
    its own count, which a join brings.  How the rows are split among tasks
    changes the trained network, and with it the scores, slightly.

    Missing and empty texts have no words, a sum of 0 and no mean.  Repeated
    rows count as often as they occur.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    scratch = Scratch(spark, "pseudo-likelihood")
    word_counts = scratch.keep(count_words(texts), "word-counts")
    built = build_vocabulary(word_counts)
    vocabulary = spark.sparkContext.broadcast(tuple(built))
    vectors = spark.sparkContext.broadcast(train_network(texts, built))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary(*vocabulary.value)
        network = WindowNetwork(known.counts, known.starts)
        network.vectors = vectors.value
        for batch in batches:
            units, shares, others = zip(*map(known.read, batch["text"])) if len(batch) else ((), (), ())
            sizes = np.array([len(u) for u in units], dtype=np.int64)
            reached = np.concatenate([[0], np.cumsum(network.read_all(_joined(units, network.end)), dtype=float)])
            ends = np.cumsum(sizes + REACH)
            sums = reached[ends - REACH] - reached[ends - REACH - sizes] + [s.sum() for s in shares]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "summed": sums, "rare": others})

    scored = scratch.keep(
        texts.mapInPandas(score, "doc_id long, n_words long, summed double, rare array<long>").withColumn("row", F.monotonically_increasing_id()),
        "scored",
    )
    # a word that occurs once already has its share
    repeated = word_counts.where("n > 1").select("word", F.ln("n").alias("more"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(repeated, "word").groupBy("row").agg(F.sum("more").alias("more"))
    total = F.col("summed") + F.coalesce("more", F.lit(0.0))
    return (
        scored.select("doc_id", "n_words", "summed", "row")
        .join(rare, "row", "left")
        .select("doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"))
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document."""
    return score_documents(read_table(spark, folder, "documents"))
