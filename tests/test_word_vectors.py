"""Word vectors: the factorisation against NumPy, and words that keep the same company."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tabkit.operators import word_vectors as W
from tabkit.plans.review_models import EXPANSION_K, nearest_words, review_lexicon_expansion
from tabkit.plans.reviews import NEGATIVE_WORDS, POSITIVE_WORDS


def texts(spark, lists):
    return spark.createDataFrame([(t,) for t in lists], "tokens array<string>")


def expected_information(lists, window):
    """Mutual information of every two words, counted with plain loops."""
    met = Counter()
    for t in lists:
        for i, a in enumerate(t or []):
            for b in t[i + 1 : i + 1 + window]:
                met[a, b] += 1
                met[b, a] += 1
    total = Counter()
    for (a, _), n in met.items():
        total[a] += n
    everything = sum(total.values())
    out = {}
    for (a, b), n in met.items():
        rarer = min(total[a], total[b])
        value = math.log(n * everything / (total[a] * total[b])) * n / (n + 1) * rarer / (rarer + 1)
        if value > 0:
            out[a, b] = value
    return out


def test_information_equals_plain_loops(spark):
    rng = np.random.default_rng(1)
    lists = [[f"w{i}" for i in rng.zipf(1.6, rng.integers(0, 12)) if i < 40] for _ in range(200)] + [["w1", "w1"], [], None]
    rows = texts(spark, lists).where("size(tokens) > 0").selectExpr("tokens", "1L AS rows")
    got = W.mutual_information(W.neighbour_counts(rows, 3)).toPandas()
    assert dict(zip(zip(got.word, got.context), got.value)) == pytest.approx(expected_information(lists, 3))


@pytest.mark.parametrize("size", [4, 30])
def test_factors_equal_numpy(spark, size):
    """The strongest directions come out whether or not there are more of them than numbers in a vector."""
    rng = np.random.default_rng(2)
    axes, _ = np.linalg.qr(rng.normal(size=(20, 20)))
    strength = np.zeros(20)
    strength[:6] = [90, -70, 50, 30, 0.2, 0.1]
    matrix = (axes * strength) @ axes.T
    rows = [(f"w{i:02}", f"w{j:02}", float(matrix[i, j])) for i in range(20) for j in range(20)]
    got = W.factorise(spark.createDataFrame(rows, "word string, context string, value double"), size).toPandas().sort_values("word")
    vectors = np.vstack(got.vector)
    assert vectors.shape == (20, size)
    kept = np.where(np.arange(20) < size, np.abs(strength), 0)
    assert np.allclose(vectors @ vectors.T, (axes * kept) @ axes.T, atol=1e-6)


def test_words_in_the_same_places_are_neighbours(spark):
    """Made-up sentences: each of two words for one thing stands in the same surroundings, never beside the other."""
    rng = np.random.default_rng(3)
    things = {f"thing{i}": [f"thing{i}", f"item{i}"] for i in range(15)}
    places = {name: rng.choice([f"c{j}" for j in range(60)], 8, replace=False) for name in things}
    lists = []
    for name, spellings in things.items():
        for _ in range(60):
            around = rng.choice(places[name], 4, replace=False).tolist()
            lists.append(around[:2] + [str(rng.choice(spellings))] + around[2:])
    vectors = W.word_vectors(texts(spark, lists), size=40, window=2)
    near = nearest_words(vectors, list(things), 1).toPandas()
    assert dict(zip(near.seed, near.word)) == {name: spellings[1] for name, spellings in things.items()}


def test_odd_texts(spark):
    assert W.word_vectors(texts(spark, [None, []]), size=5, window=2).count() == 0
    # a word without company keeps a vector, and is nobody's neighbour
    lonely = W.word_vectors(texts(spark, [["alone"], ["a", "b"], ["a", "b"], None]), size=5, window=2)
    got = {r.word: r.vector for r in lonely.collect()}
    assert set(got) == {"alone", "a", "b"} and got["alone"] == [0.0] * 5
    assert {(r.seed, r.word) for r in nearest_words(lonely, ["a", "alone"], 3).collect()} <= {("a", "b")}
    often = W.word_vectors(texts(spark, [["a", "b", "rare"], ["a", "b"]]), size=5, window=2, min_count=2)
    assert {r.word for r in often.collect()} == {"a", "b"}


def test_lexicon_expansion_holds_seeds_and_their_nearest(spark, sf0001):
    got = review_lexicon_expansion(spark, sf0001).toPandas()
    assert not got.duplicated(["polarity", "word"]).any()
    for polarity, seeds in (("positive", POSITIVE_WORDS), ("negative", NEGATIVE_WORDS)):
        part = got[got.polarity == polarity].set_index("word")
        present = [w for w in seeds if w in part.index]
        assert present and all(w in part.seeds[w] for w in present)
        for seed in present:
            cosine = {
                w: float(np.dot(v, part.vector[seed]) / np.linalg.norm(v) / np.linalg.norm(part.vector[seed]))
                for w, v in part.vector.items()
                if w != seed
            }
            near = {w for w in cosine if seed in part.seeds[w]}
            assert 0 < len(near) <= EXPANSION_K
            # no word of the lexicon that stands closer was left out
            assert max([c for w, c in cosine.items() if w not in near], default=-1) <= min(cosine[w] for w in near) + 1e-9
