"""Review models: a class-balanced bag-of-words sentiment classifier and word vectors.

The classifier's vocabulary is chosen on the training part only, vectors are
sparse and binary, and the multinomial logistic regression weights each
class by n / (k · n_class).  Word vectors come from counts of neighbouring
words (:mod:`tabkit.operators.word_vectors`); nearest words are found by
broadcasting the handful of seed vectors against the distributed vocabulary
and keeping the top k per seed with a rank filter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.operators.metrics import classification_report, one_vs_rest_auc
from tabkit.operators.word_vectors import word_vectors
from tabkit.plans.reviews import (
    CLASSES,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    binary_vectors,
    clean_text,
    document_frequency_vocabulary,
    reviews,
    stem_token_lists,
    text_tokens,
    truth_class,
)

SEED = 42
SPLITS = [("train", 0.6), ("valid", 0.2), ("test", 0.2)]
VOCABULARY_SIZE = 1000
VECTOR_SIZE = 100
WINDOW = 5
MIN_COUNT = 1
SIMILAR_K = 10
EXPANSION_K = 20


def split_rows(df: DataFrame, fractions=SPLITS, seed: int = SEED) -> DataFrame:
    """Reproducible split of rows by a hash of their content and their occurrence number among identical rows.

    Identical rows get occurrence numbers 1, 2, … so copies can land in
    different parts; cut points come from the hash rank, so the parts have
    exact sizes on any layout.
    """
    from tabkit.operators.rows import global_row_number

    cols = df.columns
    occurrence = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    keyed = df.withColumn("__occ", occurrence).withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("__occ")))
    numbered = global_row_number(keyed, ["__h", *cols, "__occ"], name="__pos")
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    numbered = numbered.crossJoin(F.broadcast(total))
    expr = None
    acc = 0.0
    for name, frac in fractions[:-1]:
        acc += frac
        cond = F.col("__pos") <= F.round(F.col("__n") * F.lit(acc))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return numbered.withColumn("split", expr.otherwise(F.lit(fractions[-1][0]))).drop("__occ", "__h", "__pos", "__n")


def review_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balanced logistic regression on binary bag-of-words vectors; per-class test quality and AUC."""
    rows = reviews(spark, folder).where(F.col("overall").isNotNull() & F.col("review_text").isNotNull())
    rows = split_rows(rows.select("review_text", "overall", "reviewer_id", "asin", "unix_review_time"))
    words = F.filter(F.split(clean_text(F.col("review_text")), " "), lambda w: F.length(w) > 0)
    docs = rows.select(
        "split",
        truth_class(F.col("overall")).alias("truth"),
        F.filter(stem_token_lists(words), lambda w: F.length(w) > 1).alias("terms"),
        F.lit(1).alias("rows"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = document_frequency_vocabulary(docs.where(F.col("split") == "train"), VOCABULARY_SIZE)
    terms = [r.word for r in vocab.orderBy("index").collect()]
    vectors = binary_vectors(docs, terms)
    label_of = F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(float(i)))])
    vectors = vectors.withColumn("label", label_of[F.col("truth")])
    train = vectors.where(F.col("split") == "train")
    counts = {r.truth: r["count"] for r in train.groupBy("truth").count().collect()}
    n = sum(counts.values())
    k = len(counts)
    weight_of = F.create_map(*[x for c, m in counts.items() for x in (F.lit(c), F.lit(n / (k * m)))])
    train = train.withColumn("w", weight_of[F.col("truth")])
    model = LogisticRegression(
        family="multinomial", regParam=1.0 / max(n, 1), elasticNetParam=0.0, weightCol="w", standardization=False, maxIter=200
    ).fit(train)
    name_of = F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(float(i)), F.lit(c))])
    scored = model.transform(vectors.where(F.col("split") == "test")).select(
        "truth", name_of[F.col("prediction")].alias("predicted"), vector_to_array("probability").alias("p"), F.lit(1).alias("n")
    )
    report = classification_report(scored, "truth", "predicted", CLASSES)
    aucs = one_vs_rest_auc(
        scored.select("truth", "n", *[F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(CLASSES)]),
        "truth",
        CLASSES,
        lambda c: F.col(f"p_{c}"),
    ).select("class", "auc")
    result = report.join(aucs, "class", "left").select("class", "precision", "recall", "f1", "support", "auc", "accuracy")
    rows = [r.asDict() for r in result.collect()]
    tested = [r for r in rows if r["class"] in CLASSES and r["auc"] is not None]
    for r in rows:
        if r["class"] == "weighted" and tested:
            r["auc"] = sum(t["auc"] * t["support"] for t in tested) / sum(t["support"] for t in tested)
    result = spark.createDataFrame(rows, result.schema)
    docs.unpersist()
    return result


# ---------------------------------------------------------------- word vectors


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Letter-and-digit token lists of every review text."""
    return reviews(spark, folder).where(F.col("review_text").isNotNull()).select(
        F.filter(text_tokens(F.col("review_text")), lambda t: t.rlike(r"^[\p{L}\p{N}]+$")).alias("tokens")
    )


def train_word_vectors(tokens: DataFrame, size: int = VECTOR_SIZE, window: int = WINDOW, min_count: int = MIN_COUNT) -> DataFrame:
    """Word vectors as a table of (word, vector array), from how often words stand near each other."""
    return word_vectors(tokens, size, window, min_count)


def review_word_vectors(spark: SparkSession, folder: str, table: str = "review_word_vectors") -> DataFrame:
    """Train 100-dimensional word vectors with a five-word window and store them."""
    from tabkit.sources.tables import replace_table

    return replace_table(train_word_vectors(review_tokens(spark, folder)), table)


def nearest_words(vectors: DataFrame, seeds: list[str], k: int) -> DataFrame:
    """The ``k`` words with the highest cosine similarity to each seed present in ``vectors`` (itself excluded).

    Vectors of zeros are like nothing and take no part.
    """
    spark = vectors.sparkSession
    seed_df = spark.createDataFrame([(s,) for s in seeds], "seed string")
    seed_vecs = vectors.join(seed_df, vectors["word"] == seed_df["seed"]).select("seed", F.col("vector").alias("sv"))
    norm = F.sqrt(F.aggregate(F.col("vector"), F.lit(0.0), lambda a, x: a + x * x))
    snorm = F.sqrt(F.aggregate(F.col("sv"), F.lit(0.0), lambda a, x: a + x * x))
    dot = F.aggregate(F.zip_with(F.col("vector"), F.col("sv"), lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    # the seeds are at most len(seeds) rows: a bounded broadcast
    pairs = vectors.crossJoin(F.broadcast(seed_vecs)).where(F.col("word") != F.col("seed"))
    scored = pairs.select("seed", "word", "vector", F.try_divide(dot, norm * snorm).alias("similarity")).where("similarity IS NOT NULL")
    w = Window.partitionBy("seed").orderBy(F.col("similarity").desc(), F.col("word").asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def review_similar_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest words to each seed sentiment word."""
    vectors = train_word_vectors(review_tokens(spark, folder))
    return nearest_words(vectors, POSITIVE_WORDS + NEGATIVE_WORDS, SIMILAR_K).select(
        "seed", F.col("rank").cast("int"), "word", "similarity"
    )


def review_lexicon_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Each polarity's seed words plus their twenty nearest words, with vectors."""
    vectors = train_word_vectors(review_tokens(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for polarity, seeds in (("positive", POSITIVE_WORDS), ("negative", NEGATIVE_WORDS)):
        near = nearest_words(vectors, seeds, EXPANSION_K).select("word", "vector", "seed")
        own = vectors.join(F.broadcast(vectors.sparkSession.createDataFrame([(s,) for s in seeds], "word string")), "word").select(
            "word", "vector", F.col("word").alias("seed")
        )
        parts.append(near.unionByName(own).withColumn("polarity", F.lit(polarity)))
    out = parts[0].unionByName(parts[1])
    expanded = out.groupBy("polarity", "word").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("seed")).alias("seeds"))
    return expanded


def review_neighbour_map(spark: SparkSession, folder: str) -> DataFrame:
    """Two-dimensional principal-component coordinates of each seed and its ten nearest words, one projection per seed."""
    vectors = train_word_vectors(review_tokens(spark, folder))
    seeds = POSITIVE_WORDS + NEGATIVE_WORDS
    near = nearest_words(vectors, seeds, SIMILAR_K).select("seed", "word", "vector")
    own = vectors.join(spark.createDataFrame([(s,) for s in seeds], "word string"), "word").select(
        F.col("word").alias("seed"), "word", "vector"
    )
    points = near.unionByName(own)

    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.vstack(pdf["vector"].to_numpy())
        centred = x - x.mean(axis=0)
        _, _, vt = np.linalg.svd(centred, full_matrices=False)
        comps = vt[:2]
        for j in range(comps.shape[0]):
            if comps[j, np.argmax(np.abs(comps[j]))] < 0:
                comps[j] = -comps[j]
        xy = centred @ comps.T
        if xy.shape[1] < 2:
            xy = np.hstack([xy, np.zeros((len(xy), 2 - xy.shape[1]))])
        return pd.DataFrame({"seed": pdf["seed"], "word": pdf["word"], "x": xy[:, 0], "y": xy[:, 1]})

    # each group is one seed and its ten neighbours: eleven rows at most
    return points.groupBy("seed").applyInPandas(project, "seed string, word string, x double, y double")
