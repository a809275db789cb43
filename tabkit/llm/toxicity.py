"""Toxic documents and sentences by multiple-instance learning with a noisy-or."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.store import unused
from tabkit.sources.tables import read_table

SLOTS = 1 << 20
GRAM = 5
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\v\f\r.!?", bytes(range(97, 123)) + b"    \n\n\n")


class ToxicityModel(NamedTuple):
    """A weight for each hashed run of five bytes, and the bias of every sentence."""

    weights: np.ndarray
    bias: float


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of every five-byte run, the number of the sentence it starts in, and the sentences' first bytes."""
    raw = b"\n" + (text or "").encode("utf-8", "surrogatepass").translate(_FOLD) + b" " * GRAM
    data = np.frombuffer(raw, dtype=np.uint8)
    ends = data == 10
    sentence = np.cumsum(ends)[: 1 - GRAM] - 1
    spaced = np.where(ends, 32, data).astype(np.uint64)
    code = np.zeros(len(data) - GRAM + 1, dtype=np.uint64)
    for i in range(GRAM):
        code = (code << np.uint64(8)) | spaced[i : len(data) - GRAM + 1 + i]
    slots = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    return slots.astype(np.int64), sentence, np.flatnonzero(ends)


def fit_noisy_or(texts: list[str | None], toxic: np.ndarray, features: int = 4096, steps: int = 400) -> ToxicityModel:
    """Learn sentence weights from document labels alone.

    A document is toxic unless every sentence is clean: 1 - prod(1 - p), where
    p is the logistic score of a sentence.  The ``features`` runs that differ
    most between toxic and clean documents take part.
    """
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    seen = np.zeros((2, SLOTS))
    for text, label in zip(texts, toxic):
        seen[int(label), np.unique(_grams(text)[0])] += 1
    share_clean, share_toxic = seen[0] / n_clean, seen[1] / n_toxic
    pooled = seen.sum(axis=0) / (n_toxic + n_clean)
    differs = np.abs(share_toxic - share_clean) / np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean) + 1e-9)
    differs[seen.sum(axis=0) < 3] = 0
    chosen = np.argsort(-differs, kind="stable")[:features]
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))

    columns, instances, documents, first = [], [], [], 0
    for number, text in enumerate(texts):  # read again, as all runs of all texts would fill the driver
        slots, sentence, starts = _grams(text)
        used = place[slots] >= 0
        columns.append(place[slots[used]])
        instances.append(sentence[used] + first)
        documents.append(np.full(len(starts), number))
        first += len(starts)
    column, instance, document = map(np.concatenate, (columns, instances, documents))

    weights, bias = np.zeros(len(chosen)), -4.0
    moment, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        z = np.clip(bias + np.bincount(instance, weights[column], minlength=first), -30, 30)
        p = 1 / (1 + np.exp(-z))
        total = np.bincount(document, np.logaddexp(0, z), minlength=len(texts))
        pull = np.where(toxic > 0, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        by_instance = pull[document] * p / len(texts)
        slope = np.append(np.bincount(column, by_instance[instance], minlength=len(chosen)) + 1e-5 * weights, by_instance.sum())
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    full = np.zeros(SLOTS, dtype=np.float32)
    full[chosen] = weights
    return ToxicityModel(full, float(bias))


def score_text(text: str | None, model: ToxicityModel, cut: float = 0.5) -> tuple[float, list[dict]]:
    """The document's score, and start, end (code points) and score of each sentence that reaches ``cut``."""
    slots, sentence, starts = _grams(text)
    z = np.clip(model.bias + np.bincount(sentence, model.weights[slots], minlength=len(starts)), -30, 30)
    score = float(-np.expm1(-np.logaddexp(0, z).sum()))
    p = 1 / (1 + np.exp(-z))
    found = np.flatnonzero(p >= cut)
    if not len(found) or not text:
        return score, []
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    ends = np.append(starts[1:], len(data) + 1) - 1
    return score, [
        {"start": int(before[starts[i]]), "end": int(before[min(ends[i] + 1, len(data))]), "score": float(p[i])} for i in found
    ]


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled ids, drawn by hash; ``labels`` has ``doc_id`` and ``toxic``.

    An id that several labels mark counts as toxic if any does.  Missing labels are ignored.
    """
    drawn = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
    if rows.empty:
        return ToxicityModel(np.zeros(SLOTS, dtype=np.float32), -4.0)
    return fit_noisy_or(rows["text"].tolist(), (rows["toxic"] > 0).to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 up) and ``sentences``, the offending ones.

    Sentences end at a full stop, exclamation or question mark or a new line.
    Missing and empty texts score as one clean sentence.  Other columns stay;
    those with the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size, whatever the corpus

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.DataFrame([score_text(text, fitted) for text in texts], columns=["score", "sentences"])

    found = unused(docs, "toxicity")
    return (
        docs.withColumn(found, scored("text"))
        .withColumn("score", F.col(f"{found}.score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .withColumn("sentences", F.col(f"{found}.sentences"))
        .drop(found)
    )


def held_out() -> Column:
    """Whether a document's label is kept from training: a fifth of all, by id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels take no part in training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "sentences")
