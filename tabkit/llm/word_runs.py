"""Stretches of text that repeat a few words over and over, by uniting suffix classes in order of shared length."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.llm.words import gram_hashes

GROUP_WORDS = 200_000  # words searched together; a longer text is searched alone
RESULT = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _words(text: str | None) -> list[bytes]:
    """The words of a text: all between spaces and the control characters tab to carriage return."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def _classes(words: np.ndarray, text_of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``width`` words or more with another of their text, in an order that keeps
    suffixes with a common start together, and the number of words that each shares with the one before it.

    Prefix doubling: each round names runs of twice as many words by the names of their halves.
    Names follow the order, but tell apart only what shares ``width`` words, so the words themselves sort the rest.
    """
    none = np.empty(0, dtype=np.int64)
    seeds = (words + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    grams = gram_hashes(seeds ^ (seeds >> np.uint64(32)), width)
    grams ^= text_of[: len(grams)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(grams)
    grams = grams[order]
    same = np.zeros(len(grams) + 1, dtype=bool)
    same[1:-1] = grams[1:] == grams[:-1]
    shared = same[:-1] | same[1:]
    places = order[shared]
    if not len(places):
        return none, none
    last = len(words) - 1
    slots = np.arange(len(places))
    first = ~same[:-1][shared]  # first of its class
    joined = ~first
    unique = len(places) + np.arange(len(words))
    levels, length = [], width
    while True:
        names = unique.astype(np.int64 if len(unique) > 2**30 else np.int32)
        start = np.maximum.accumulate(np.where(first, slots, 0))
        names[places] = start
        levels.append((length, names))
        tied = ~first | np.append(~first[1:], False)
        if not tied.any():
            break
        chosen = slots[tied]
        at = places[chosen]
        after = at + length  # at most the mark behind the text
        following = names[after]
        by_name = np.lexsort((following, *(words[np.minimum(after + i, last)] for i in range(width - 2, -1, -1)), start[chosen]))
        places[chosen] = at[by_name]
        halves = np.stack([start[chosen], following[by_name]])
        first = np.ones(len(places), dtype=bool)
        first[chosen[1:]] = (halves[:, 1:] != halves[:, :-1]).any(axis=0)
        length *= 2
    a, b = places[:-1][joined[1:]], places[1:][joined[1:]]
    total = np.zeros(len(a), dtype=np.int64)
    for length, names in reversed(levels):
        x, y = a + total, b + total
        total += length * ((np.maximum(x, y) <= last) & (names[np.minimum(x, last)] == names[np.minimum(y, last)]))
    open_ = np.ones(len(a), dtype=bool)
    for _ in range(width - 1):
        open_ &= words[np.minimum(a + total, last)] == words[np.minimum(b + total, last)]
        total += open_
    lengths = np.zeros(len(places), dtype=np.int64)
    lengths[joined] = total
    return places, lengths


def _seeds(places: np.ndarray, lengths: np.ndarray, min_power: int) -> Iterator[tuple[int, int, int]]:
    """Neighbouring places of one class whose distance fits ``min_power - 1`` times into what they share.

    Classes unite in descending order of the shared length, as Kruskal's
    algorithm joins trees.  Each keeps its places in order; places that become
    neighbours when two classes meet share exactly the length of that step.
    Yields place, next place and shared length.
    """
    edges = np.flatnonzero(lengths)
    edges = edges[np.argsort(-lengths[edges], kind="stable")]
    parent = list(range(len(places)))
    members = [[p] for p in places.tolist()]

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    times = min_power - 1
    for slot, shared in zip(edges.tolist(), lengths[edges].tolist()):
        large, small = root(slot - 1), root(slot)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        into, new = members[large], members[small]
        members[small] = None
        reach = shared // times
        cuts = [bisect_left(into, p) for p in new]
        for i, (place, cut) in enumerate(zip(new, cuts)):
            if cut and place - into[cut - 1] <= reach and (i == 0 or cuts[i - 1] < cut):
                yield into[cut - 1], place, shared
            if cut < len(into) and into[cut] - place <= reach and (i + 1 == len(new) or cuts[i + 1] > cut):
                yield place, into[cut], shared
        if len(new) > 8:
            into += new
            into.sort()
        else:
            for i, (place, cut) in enumerate(zip(new, cuts)):
                into.insert(cut + i, place)


def word_runs(texts: list[list[bytes]], min_length: int = 6, min_power: int = 4) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs (start, length, period), by start, then period.

    A run is a stretch with a smallest period that fits ``min_power`` times or
    more, of at least ``min_length`` words, that can't grow and keep its period.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[1], 1 + np.cumsum(sizes + 1)])  # a mark of its own stands around each text
    words = np.empty(begins[-1], dtype=np.int64)
    words[begins - 1] = -2 - np.arange(len(begins))
    for begin, text in zip(begins.tolist(), texts):
        words[begin : begin + len(text)] = [numbers.setdefault(w, len(numbers)) for w in text]
    text_of = np.repeat(np.arange(len(begins)), np.append(sizes + 1, 1))
    # what the first place of the shortest run shares with the place one period on
    width = min(max(min_length - period, (min_power - 1) * period) for period in range(1, min_length + 1))
    for a, b, shared in _seeds(*_classes(words, text_of, width), min_power):
        period = b - a
        if shared + period >= min_length and words[a - 1] != words[b - 1]:
            text = text_of[a]
            found[text].append((int(a - begins[text]), shared + period, period))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, joined by spaces."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def find_runs(text: Column | str, min_length: int = 6, min_power: int = 4) -> Column:
    """A struct for each text: ``n_words``, ``runs`` (``start``, ``length``, ``period``, in words) and ``collapsed``.

    ``collapsed`` is the text with each run cut back to its first period.  A
    missing or empty text has no words, no runs and an empty ``collapsed``.
    Texts are read whole; each is searched by itself.
    """

    @F.pandas_udf(RESULT)
    def search(column: pd.Series) -> pd.DataFrame:
        rows: list[tuple] = []
        group: list[list[bytes]] = []
        held = 0

        def flush() -> None:
            for words, runs in zip(group, word_runs(group, min_length, min_power)):
                rows.append((len(words), [dict(zip(("start", "length", "period"), run)) for run in runs], _collapse(words, runs)))
            group.clear()

        for value in column:
            words = _words(value)
            if group and held + len(words) > GROUP_WORDS:
                flush()
                held = 0
            group.append(words)
            held += len(words)
        if group:
            flush()
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return search(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): how much it repeats itself, its longest run and digests.

    Returns ``doc_id``, ``n_runs``, ``start``, ``length``, ``period`` and
    ``exponent_milli`` of the longest run (missing without one; ties go to the
    smallest start, then period), ``runs_sha256`` over ``start,length,period``
    and a line feed for each run, and ``collapsed_sha256``.  Other columns are ignored.
    """
    searched = docs.select("doc_id", find_runs("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return (
        searched.withColumn("top", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("top.before")).alias("start"),
            F.col("top.length").alias("length"),
            (-F.col("top.shorter")).alias("period"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
        .withColumn("exponent_milli", F.expr("(1000 * length) div period"))
    )
