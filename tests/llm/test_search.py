"""Searches in a corpus and runs of words against brute force, on small rows made up here, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tabkit.llm.phrase_index import CONTAMINATION_SQL, document_contamination, find_contamination
from tabkit.llm.ranked_search import NEIGHBOURS_SQL, benchmark_neighbours, rank_documents
from tabkit.llm.word_runs import find_runs, run_digests, word_runs
from tests.oracle import assert_frames_match, duckdb_result

# columns named like the operators' own, which must neither break them nor show in their results
SCHEMA = "doc_id long, text string, row string, term string, score string, items string, runs string"


def made_up_rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(11)
    letters = "abcdefgh"
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 2)))
    items = [" ".join(word() for _ in range(rng.choice([1, 2, 4, 9, 10, 11, 30]))) for _ in range(20)]
    texts: list[str | None] = [None, "", " \t.;", "É é", "one", " ".join(word() for _ in range(30_000))]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        if rng.random() < 0.6:
            parts.append(rng.choice(items).upper().replace(" ", rng.choice([" ", ", ", "\n"])))
        texts.append(" ".join(parts + [word()]))
    extra = ("r",) * 5
    docs = [(i, t, *extra) for i, t in enumerate(texts)]
    docs += [docs[8], docs[8], (None, texts[9], *extra), (7, "the same id again " + items[0], *extra)]
    queries = [(i, t) for i, t in enumerate([*items, None, "...", "É é", items[3]])]
    return docs, [*queries, queries[0], (1, items[2])]


@pytest.fixture(scope="module")
def rows(spark):
    docs, items = made_up_rows()
    return spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"), docs, items


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrases_of(items, width):
    out = set()
    for item, text in items:
        w = words(text)
        out |= {(item, tuple(w[i : i + width])) for i in range(max(len(w) - width + 1, 1)) if w}
    return out


def test_contamination_equals_brute_force(rows):
    docs, items, doc_rows, item_rows = rows
    expected = []
    for doc_id, text, *_ in doc_rows:
        w, hit, named = words(text), set(), set()
        for item, phrase in phrases_of(item_rows, 10):
            for i in range(len(w) - len(phrase) + 1):
                if tuple(w[i : i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    named.add(str(item))
        expected.append((doc_id, len(w), len(hit), sorted(named)))
    got = find_contamination(docs, items, slack=0).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == sorted(expected, key=str)
    assert all(r.near_items == r["items"] for r in got)
    assert sum(r.n_hit > 0 for r in got) > 20


def test_near_phrases(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = [item, item.replace("delta", "delta new"), item.replace("beta gamma", "gamma beta"), item.replace("zeta", "one two three four five"), item[6:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_contamination(docs, spark.createDataFrame([(5, item)], "item_id long, text string"), slack=1).collect()}
    assert [got[i]["items"] for i in range(5)] == [["5"], [], [], [], []]
    assert [got[i].near_items for i in range(5)] == [["5"], ["5"], ["5"], [], []]


def test_ranks_equal_brute_force(rows):
    docs, items, doc_rows, item_rows = rows
    counted = [(d, Counter(words(t))) for d, t, *_ in doc_rows]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    spread = Counter(term for _, c in counted for term in c)
    queries: dict[int, set] = {}
    for item, text in item_rows:
        queries.setdefault(item, set()).update(words(text))
    expected = []
    for item, terms in queries.items():
        scored = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t]
            )
            if score:
                scored.append((-score, doc_id is None, doc_id))
        expected += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:7])]
    got = [tuple(r) for r in rank_documents(docs, items, size=7).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_searches_equal_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_frames_match(document_contamination(spark, folder).drop("n_near_items"), duckdb_result(folder, CONTAMINATION_SQL))
        assert_frames_match(benchmark_neighbours(spark, folder), duckdb_result(folder, NEIGHBOURS_SQL))


def test_empty_tables(spark, rows):
    docs, items, *_ = rows
    assert find_contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_contamination(docs, items.limit(0)).collect()} == {0}
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert run_digests(docs.limit(0)).count() == 0


def brute_runs(w, min_length, min_power):
    found = []
    for period in range(1, len(w) // min_power + 1):
        i = 0
        while i + period < len(w):
            j = i
            while j + period < len(w) and w[j] == w[j + period]:
                j += 1
            run = w[i : j + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if j > i and len(run) >= max(min_length, min_power * period) and not shorter:
                found.append((i, len(run), period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_word_runs_equal_brute_force():
    rng = random.Random(5)
    found = 0
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 5)):
            text = []
            for _ in range(rng.randint(0, 12)):
                unit = [rng.choice([b"a", b"b", b"c"][: rng.randint(1, 3)]) for _ in range(rng.randint(1, 6))]
                text += unit * rng.choice([1, 1, 2, 4, 5, 9]) + unit[: rng.randint(0, len(unit))]
            texts.append(text)
        for shape in ((6, 4), (4, 2), (2, 3)):
            expected = [brute_runs(t, *shape) for t in texts]
            assert word_runs(texts, *shape) == expected
            found += sum(map(len, expected))
    assert found > 1000


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "a " * 300_000, "x y z  x\ty z x y z x y z x Y z", "no run here at all, none"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r.found for r in docs.select("doc_id", find_runs("text").alias("found")).collect()}
    assert [got[i].n_words for i in range(7)] == [0, 0, 0, 1, 300_000, 15, 6]
    assert [[tuple(run) for run in got[i].runs] for i in range(7)] == [[], [], [], [], [(0, 300_000, 1)], [(0, 13, 3)], []]
    assert [got[i].collapsed for i in range(7)] == ["", "", "", "one", "a", "x y z Y z", texts[6]]
    digest = {r.doc_id: r for r in run_digests(docs).collect()}
    assert (digest[5].start, digest[5].length, digest[5].period, digest[5].exponent_milli) == (0, 13, 3, 4333)
    assert digest[6].n_runs == 0 and digest[6].start is None and digest[0].runs_sha256 == digest[6].runs_sha256
