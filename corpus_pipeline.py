"""From raw documents to training pieces: clean, deduplicate, redact, mix and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.mixing import build_mix
from tabkit.llm.near_documents import keep_one_of_each
from tabkit.llm.secrets import redact_secrets
from tabkit.llm.store import Scratch
from tabkit.llm.subwords import default_model, encode_texts
from tabkit.llm.toxicity import score_toxicity, train_toxicity
from tabkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model, trained on the folder's labels, doesn't find toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    whole = docs.select("text", F.struct("*").alias("document"))  # keeps columns named like the scores
    return score_toxicity(whole, model).where("predicted = 0").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents mixed by source; small sources repeat, large ones give a part."""
    return build_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document of the mix as piece ids."""
    return encode_texts(docs.select("doc_id", "source", "text"), default_model()).select("doc_id", "source", "n_pieces", "lossless", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table is written and read again by the next."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs
