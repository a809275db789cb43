"""Review text jobs against DuckDB, brute force and hand-made examples."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabkit.plans import reviews as R
from tests.oracle import assert_frames_match, duckdb_result

EXACT = [
    ("review_vocabulary", R.review_vocabulary, R.VOCABULARY_SQL, ["review_text"]),
    ("review_top_bigrams", R.review_top_bigrams, R.TOP_BIGRAMS_SQL, ["rank"]),
    ("review_mean_vocabulary", R.review_mean_vocabulary, R.MEAN_VOCABULARY_SQL, None),
    ("review_top_ngrams", R.review_top_ngrams, R.TOP_NGRAMS_SQL, ["n", "rank"]),
    ("review_term_weights", R.review_term_weights, R.TERM_WEIGHTS_SQL, ["rank"]),
    ("review_collocations", R.review_collocations, R.COLLOCATIONS_SQL, ["word1", "word2"]),
    ("review_lexicon_sentiment", R.review_lexicon_sentiment, R.LEXICON_SENTIMENT_SQL, ["review_text"]),
    ("review_preprocess", R.review_preprocess, R.PREPROCESS_SQL, ["review_text"]),
    ("review_sentiment_by_product", R.review_sentiment_by_product, R.SENTIMENT_BY_PRODUCT_SQL, ["asin"]),
    ("review_star_counts", R.review_star_counts, R.STAR_COUNTS_SQL, ["overall"]),
]


@pytest.mark.parametrize("name,job,sql,key", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duckdb_result(folder, sql), rel=1e-9, key=key)


def test_collocations_planted_pairs(spark):
    """Made-up texts of random words in which two pairs stand together on purpose, one of them in the plural too."""
    rng = np.random.default_rng(5)
    texts = []
    for i in range(400):
        words = rng.choice([f"w{j}" for j in range(30)], 12).tolist()
        words[4:4] = [["battery", "life"], ["phone", "case"], ["phones", "cases"], ["the", "case"]][i % 4]
        texts.append((words, 1))
    texts.append((["glass", "glas", "class"], 1))
    df = spark.createDataFrame(texts, "words array<string>, rows bigint")
    got = {(r.word1, r.word2): r.occurrences for r in R.collocations(df, ["the"]).collect()}
    assert got == {("battery", "life"): 100, ("phone", "case"): 200}
    forms = R.singular_forms(*[df.select(F.explode("words").alias("word")).distinct()] * 2)
    assert {(r.word, r.singular) for r in forms.collect()} == {("phones", "phone"), ("cases", "case")}
    assert R.collocations(df.limit(0), []).count() == 0


def test_lexicon_examples(spark):
    df = spark.createDataFrame([("good",), ("Good, great",), ("goodness goods",), ("bad sad",)], "t string")
    got = df.select(R.sentiment_label(R.lexicon_score(F.col("t"), R.POSITIVE_WORDS, R.NEGATIVE_WORDS))).collect()
    assert [r[0] for r in got] == ["neutral", "positive", "positive", "negative"]


def test_tokens_and_preprocess_examples(spark):
    df = spark.createDataFrame([("Don't  STOP\tthe Música!",)], "t string")
    row = df.select(R.text_tokens(F.col("t")).alias("tok"), R.clean_text(F.col("t")).alias("c")).collect()[0]
    assert row.tok == ["don", "'", "t", "stop", "the", "música", "!"]
    assert row.c == "dont stop música"


def test_auc_example(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 2, 1), ("b", 2, 1), ("b", 3, 1)], "label string, score int, n int")
    got = R.one_vs_rest_auc(df, "label", ["b"], lambda c: F.col("score")).where("class = 'b'").collect()[0]
    assert got.auc == pytest.approx(0.875)


def test_sentiment_report_and_auc_brute_force(spark, sf001):
    rows = duckdb_result(sf001, "SELECT overall, review_text FROM reviews WHERE overall IS NOT NULL AND review_text IS NOT NULL")
    low = rows.review_text.str.lower()
    score = sum(low.str.count(w) for w in R.POSITIVE_WORDS) - sum(low.str.count(w) for w in R.NEGATIVE_WORDS)
    truth = np.where(rows.overall >= 4, "positive", np.where(rows.overall <= 2, "negative", "neutral"))
    pred = np.where(score > 1, "positive", np.where(score < -1, "negative", "neutral"))
    report = R.review_sentiment_report(spark, sf001).toPandas().set_index("class")
    assert report.loc["macro", "accuracy"] == pytest.approx((truth == pred).mean())
    for c in R.CLASSES:
        tp = ((truth == c) & (pred == c)).sum()
        prec = tp / (pred == c).sum() if (pred == c).sum() else 0.0
        rec = tp / (truth == c).sum() if (truth == c).sum() else 0.0
        assert report.loc[c, "precision"] == pytest.approx(prec)
        assert report.loc[c, "recall"] == pytest.approx(rec)
        assert report.loc[c, "support"] == (truth == c).sum()
    auc = R.review_sentiment_auc(spark, sf001).toPandas().set_index("class")
    values = {"positive": score, "negative": -score, "neutral": -np.abs(score)}
    for c in R.CLASSES:
        v = np.asarray(values[c], dtype=float)
        pos, neg = v[truth == c], v[truth != c]
        if len(pos) and len(neg):
            exp = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
            assert auc.loc[c, "auc"] == pytest.approx(exp)


def test_stems_and_bag_of_words(spark, sf001):
    stems = R.review_stems(spark, sf001).toPandas().set_index("word")
    from tabkit.functions.stemmer import porter_stem

    for w, row in stems.head(200).iterrows():
        assert row.stem == porter_stem(w)
    vocab = R.review_bag_of_words(spark, sf001).toPandas()
    assert vocab["index"].tolist() == list(range(len(vocab)))
    assert (vocab.word.str.len() > 1).all()
    assert vocab.doc_freq.is_monotonic_decreasing
    vectors = spark.table("review_bag_of_words_vectors")
    assert vectors.count() > 0


def test_product_reviewers_approx(spark, sf001):
    got = R.review_product_reviewers_approx(spark, sf001).toPandas().set_index("asin")
    exp = duckdb_result(sf001, "SELECT asin, count(*) AS reviews, count(DISTINCT reviewer_id) AS d FROM reviews GROUP BY asin").set_index("asin")
    assert (got.reviews == exp.reviews.reindex(got.index)).all()
    for asin, r in exp.iterrows():
        g = got.loc[asin, "approx_reviewers"]
        assert g == r.d if r.d <= 100 else abs(g - r.d) <= 0.05 * r.d


def test_sample_exact_and_reproducible(spark, sf001):
    df = spark.read.parquet(f"{sf001}/reviews.parquet")
    n = df.count()
    k = n // 3
    a = R.sample_exact(df, k, seed=7).toPandas()
    b = R.sample_exact(df.repartition(5).orderBy(F.rand(1)), k, seed=7).toPandas()
    assert len(a) == k == len(b)
    def rows_of(f):
        return sorted(map(tuple, f.astype(str).values.tolist()))

    assert rows_of(a) == rows_of(b)
    assert R.sample_exact(df, n + 10).count() == n
    all_rows = pd.Series(map(tuple, df.toPandas().astype(str).values.tolist())).value_counts()
    picked = pd.Series(map(tuple, a.astype(str).values.tolist())).value_counts()
    assert all(picked[t] <= all_rows[t] for t in picked.index)
