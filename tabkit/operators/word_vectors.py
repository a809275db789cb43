"""Word vectors from the company words keep, with the vocabulary spread over the cluster.

Words that stand within a few places of each other are counted, the counts are
weighted by mutual information (how much more often two words meet than chance
would have it), and the resulting symmetric matrix, held as one row per pair of
words, is factorised by random projection: a product with random signs finds
the directions that matter, two more products sharpen and measure them.

Every product is a join and a grouped sum, so no task and no driver ever holds
the vocabulary.  Only square matrices as wide as the vectors are collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.session import ensure_checkpoint_dir

# Directions tried beyond those kept; they make the kept ones more exact.
EXTRA_DIRECTIONS = 10
# Directions whose energy is below this share of the strongest one's are rounding noise.
NOISE = 1e-12


def neighbour_counts(tokens: DataFrame, window: int) -> DataFrame:
    """How often each ``word`` has each ``context`` word at most ``window`` places before or after it.

    ``tokens`` has one list of words (``tokens``) per text and the number of texts it stands for (``rows``).  The
    result is symmetric; a word beside itself counts once in each direction.
    """
    gaps = tokens.withColumn("gap", F.explode(F.sequence(F.lit(1), F.lit(window)))).where("gap < size(tokens)")
    length = F.size("tokens") - F.col("gap")
    first, second = F.slice("tokens", F.lit(1), length), F.slice("tokens", F.col("gap") + 1, length)
    met = gaps.select("rows", F.explode(F.zip_with(first, second, lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))).alias("p"))
    once = met.groupBy("p.a", "p.b").agg(F.sum("rows").alias("n"))
    both = F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    itself = F.array(F.struct("a", "b", (F.col("n") * 2).alias("n")))
    return once.select(F.explode(F.when(F.col("a") == F.col("b"), itself).otherwise(both)).alias("p")).select(
        F.col("p.a").alias("word"), F.col("p.b").alias("context"), F.col("p.n").alias("n")
    )


def mutual_information(counts: DataFrame) -> DataFrame:
    """Positive pointwise mutual information of each pair (``value``), lowered for pairs and words seen rarely.

    Pairs that meet no more often than by chance are left out.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()  # read once for the pairs and again for each total
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    everything = totals.agg(F.sum("total").alias("all"))
    rarer = F.least("word_total", "context_total")
    trust = F.col("n") / (F.col("n") + 1) * rarer / (rarer + 1)
    chance = F.col("word_total").cast("double") * F.col("context_total") / F.col("all")
    return (
        counts.join(totals.withColumnRenamed("total", "word_total"), "word")
        .join(totals.select(F.col("word").alias("context"), F.col("total").alias("context_total")), "context")
        .crossJoin(F.broadcast(everything))  # one row
        .select("word", "context", (F.log(F.col("n") / chance) * trust).alias("value"))
        .where("value > 0")
    )


def _random_sign(word: Column, i: int) -> Column:
    """The ``i``-th of a word's random signs, the same wherever it is computed."""
    bit = F.shiftrightunsigned(F.xxhash64(word, F.lit(i // 64)), i % 64).bitwiseAND(F.lit(1))
    return (bit * 2 - 1).cast("double")


def _product(matrix: DataFrame, entry, width: int) -> DataFrame:
    """For each word, the sum over its contexts of ``value`` times the context's vector, given by ``entry(i)``."""
    sums = matrix.groupBy("word").agg(*[F.sum(F.col("value") * entry(i)).alias(f"x{i}") for i in range(width)])
    return sums.select("word", F.array(*[f"x{i}" for i in range(width)]).alias("vector"))


def _gram(pairs: DataFrame, left: str, right: str, width: int) -> np.ndarray:
    """Sum over all rows of the outer product of two vector columns: a ``width`` x ``width`` matrix."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for b in batches:
            if len(b):
                total += np.vstack(b[left]).T @ np.vstack(b[right])
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = pairs.select(left, right).mapInPandas(partial, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(width * width)
    for r in cells.collect():
        out[r.cell] = r.value
    return out.reshape(width, width)


def _turn(vectors: DataFrame, by: np.ndarray) -> DataFrame:
    """Each word's vector multiplied by a small matrix."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield pd.DataFrame({"word": b["word"], "vector": list(np.vstack(b["vector"]) @ by)})

    return vectors.mapInPandas(run, "word string, vector array<double>")


def _orthonormal(vectors: DataFrame, width: int) -> tuple[DataFrame, int]:
    """The same directions at right angles and of unit length, without those that are only noise."""
    vectors = vectors.checkpoint()
    energy, axes = np.linalg.eigh(_gram(vectors.withColumn("same", F.col("vector")), "vector", "same", width))
    real = energy > NOISE * max(energy.max(), 0.0)
    return _turn(vectors, axes[:, real] / np.sqrt(energy[real])).checkpoint(), int(real.sum())


def factorise(matrix: DataFrame, size: int) -> DataFrame:
    """Vectors of ``size`` numbers whose products approximate a symmetric matrix of (``word``, ``context``, ``value``).

    A matrix with fewer than ``size`` independent directions is matched exactly and its vectors end in zeros.
    Directions with a negative eigenvalue count by its size.
    """
    ensure_checkpoint_dir(matrix.sparkSession)
    matrix = matrix.checkpoint()
    width = size + EXTRA_DIRECTIONS
    base, width = _orthonormal(_product(matrix, lambda i: _random_sign(F.col("context"), i), width), width)
    if not width:
        return base

    def times(vectors: DataFrame) -> DataFrame:
        # small vocabularies are sent to the matrix by the planner, large ones meet it in a shuffle
        joined = matrix.join(vectors.select(F.col("word").alias("context"), "vector"), "context")
        return _product(joined, lambda i: F.col("vector")[i], width)

    base, kept = _orthonormal(times(base), width)
    width = kept
    image = times(base).withColumnRenamed("vector", "image")
    strength, axes = np.linalg.eigh(_gram(base.join(image, "word"), "vector", "image", width))
    best = np.argsort(-np.abs(strength))[:size]
    final = np.zeros((width, size))
    final[:, : len(best)] = axes[:, best] * np.sqrt(np.abs(strength[best]))
    return _turn(base, final)


def word_vectors(tokens: DataFrame, size: int, window: int, min_count: int = 1) -> DataFrame:
    """One vector (``vector``) for each ``word`` that occurs at least ``min_count`` times.

    ``tokens`` has a column ``tokens``, one list of words per text; missing and empty lists add nothing.  Words that
    keep the same company get like vectors.  A word that never stands near another more often than by chance gets
    a vector of zeros, which is like nothing.
    """
    texts = tokens.where("size(tokens) > 0").groupBy("tokens").agg(F.count(F.lit(1)).alias("rows"))
    words = texts.select("rows", F.explode("tokens").alias("word")).groupBy("word").agg(F.sum("rows").alias("n"))
    words = words.where(F.col("n") >= min_count).select("word")
    counts = neighbour_counts(texts, window)
    if min_count > 1:
        counts = counts.join(words, "word", "left_semi").join(words.withColumnRenamed("word", "context"), "context", "left_semi")
    vectors = factorise(mutual_information(counts), size)
    return words.join(vectors, "word", "left").select("word", F.coalesce("vector", F.array_repeat(F.lit(0.0), size)).alias("vector"))
