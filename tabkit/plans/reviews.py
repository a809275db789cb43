"""Product review text analytics.

Token statistics (vocabulary sizes, bigrams, word-cloud weights), rule-based
sentiment from word lists and its evaluation against star ratings,
normalisation for modelling (punctuation, case, stop words, Porter stems),
bag-of-words vocabularies, sketch-based distinct counts, exact reproducible
samples and the loading of raw JSON-lines exports.

Repeated review texts are common, so text work runs once per distinct text
and counts are carried as weights; everything else is expressions on
Spark's JVM side, with Python only for stemming.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tabkit.functions.stemmer import porter_stem
from tabkit.functions.text import TOKEN_PATTERN, count_substring, strip_punctuation
from tabkit.functions.vectorized import batch_udf
from tabkit.operators.frames import distinct_estimates
from tabkit.operators.metrics import classification_report, one_vs_rest_auc
from tabkit.operators.rows import global_row_number, top_n
from tabkit.sources.tables import read_table, replace_table

# Default sentiment word lists.
POSITIVE_WORDS = ["good", "favourite", "great", "amazing", "happy"]
NEGATIVE_WORDS = ["bad", "terrible", "awful", "disgusting", "sad"]
# Default stop words removed before word counts and modelling.
STOP_WORDS = ["a", "an", "the", "and", "or", "but", "of", "to", "in", "on", "for", "with", "is", "was", "it", "this", "my", "i"]
CLASSES = ["negative", "neutral", "positive"]
WHITESPACE = r"(?U)[\s\x1c-\x1f]+"
# Log-likelihood ratio above which two words belong together.
COLLOCATION_SCORE = 30.0
SAMPLE_SIZE = 50_000
SAMPLE_SEED = 42


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The raw reviews table."""
    return read_table(spark, folder, "reviews")


def distinct_texts(df: DataFrame, text: str = "review_text") -> DataFrame:
    """One row per distinct non-null text with the number of rows holding it."""
    return df.where(F.col(text).isNotNull()).groupBy(text).agg(F.count(F.lit(1)).alias("rows"))


def text_tokens(c: Column) -> Column:
    """Unicode lower-cased tokens: runs of letters and digits, and every other non-space character."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def word_tokens(c: Column) -> Column:
    """The letter-and-digit tokens of a text (punctuation tokens dropped)."""
    return F.filter(text_tokens(c), lambda t: t.rlike(r"^[\p{L}\p{N}]+$"))


def review_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct tokens of each distinct review text."""
    texts = distinct_texts(reviews(spark, folder))
    return texts.select(
        "review_text", F.size(F.array_distinct(text_tokens(F.col("review_text")))).cast("int").alias("vocabulary"), "rows"
    )


def review_top_bigrams(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Most frequent adjacent token pairs within reviews (pairs never cross reviews)."""
    texts = distinct_texts(reviews(spark, folder)).withColumn("t", text_tokens(F.col("review_text")))
    pairs = texts.select(
        "rows",
        F.explode(
            F.zip_with(F.col("t"), F.slice(F.col("t"), 2, F.greatest(F.size("t") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
        ).alias("bigram"),
    ).where(F.col("bigram").contains(" "))
    counts = pairs.groupBy("bigram").agg(F.sum("rows").alias("count"))
    return top_n(counts, k, [F.col("count").desc(), F.col("bigram").asc()]).select("rank", "bigram", "count")


def review_mean_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of distinct tokens per review."""
    rows = F.sum("rows")
    return review_vocabulary(spark, folder).agg(
        F.coalesce(rows, F.lit(0)).alias("reviews"), F.round(F.sum(F.col("vocabulary") * F.col("rows")) / rows, 2).alias("mean_vocabulary")
    )


MEAN_VOCABULARY_SQL = r"""
SELECT count(*) AS reviews, round(avg(len(list_distinct(regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+|[^\p{L}\p{N}\s]')))), 2)
  AS mean_vocabulary FROM reviews WHERE review_text IS NOT NULL
"""


def review_top_ngrams(spark: SparkSession, folder: str, longest: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` most frequent token sequences of each length up to ``longest`` within reviews."""
    texts = distinct_texts(reviews(spark, folder)).select("rows", text_tokens(F.col("review_text")).alias("t"))
    starts = texts.select("rows", "t", F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("n")).where("n <= size(t)")
    sequences = starts.select("rows", "n", F.explode(F.expr("transform(sequence(1, size(t) - n + 1), i -> array_join(slice(t, i, n), ' '))")).alias("ngram"))
    counts = sequences.groupBy("n", "ngram").agg(F.sum("rows").alias("occurrences"))
    rank = F.row_number().over(Window.partitionBy("n").orderBy(F.desc("occurrences"), "ngram"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("n", "rank", "ngram", "occurrences")


TOP_NGRAMS_SQL = r"""
WITH t AS (SELECT regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+|[^\p{L}\p{N}\s]') AS t FROM reviews WHERE review_text IS NOT NULL),
s AS (SELECT n::INT AS n, unnest(list_transform(range(1, len(t) - n + 2), lambda i: array_to_string(t[i:i + n - 1], ' '))) AS ngram
  FROM t, range(1, 6) r(n) WHERE len(t) >= n)
SELECT n, row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, ngram)::INT AS rank, ngram, count(*) AS occurrences
FROM s GROUP BY n, ngram QUALIFY rank <= 10
"""


def review_term_weights(spark: SparkSession, folder: str, k: int = 100, stop_words: list[str] | None = None) -> DataFrame:
    """Word-cloud weights: the ``k`` most frequent non-stop words scaled by the largest count."""
    stops = stop_words if stop_words is not None else STOP_WORDS
    texts = distinct_texts(reviews(spark, folder))
    words = texts.select("rows", F.explode(word_tokens(F.col("review_text"))).alias("word"))
    if stops:
        words = words.where(~F.col("word").isin(stops))
    counts = words.groupBy("word").agg(F.sum("rows").alias("count"))
    top = top_n(counts, k, [F.col("count").desc(), F.col("word").asc()])
    return top.select(
        "rank", "word", "count", (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight")
    )


def singular_forms(words: DataFrame, known: DataFrame) -> DataFrame:
    """Each ``word`` with its ``singular``: a word in -s (not -ss) loses the s if the rest is a ``known`` word too."""
    rest = F.expr("substring(word, 1, length(word) - 1)")
    plural = words.where("word LIKE '%s' AND word NOT LIKE '%ss'").select("word", rest.alias("singular"))
    return plural.join(known.select(F.col("word").alias("singular")), "singular", "left_semi")


def collocations(texts: DataFrame, stop_words: list[str], least_score: float = COLLOCATION_SCORE) -> DataFrame:
    """Pairs of neighbouring words that meet far more often than chance, by log-likelihood ratio.

    ``texts`` has one list of ``words`` per text and the number of texts it stands for (``rows``).  Pairs with a stop
    word don't count.  Plurals count as their singular where the texts hold it.
    """
    ahead = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pair = F.zip_with("words", ahead, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    met = texts.select("rows", F.explode(pair).alias("p")).where(F.col("p.b").isNotNull())
    if stop_words:
        met = met.where(~F.col("p.a").isin(stop_words) & ~F.col("p.b").isin(stop_words))
    counts = met.groupBy("p.a", "p.b").agg(F.sum("rows").alias("n"))
    known = texts.select(F.explode("words").alias("word")).distinct()
    if stop_words:
        known = known.where(~F.col("word").isin(stop_words))
    forms = singular_forms(known, known)
    for side in ("a", "b"):
        counts = counts.join(forms.withColumnsRenamed({"word": side, "singular": "one"}), side, "left")
        counts = counts.withColumn(side, F.coalesce("one", side)).drop("one")
    pairs = counts.groupBy(F.col("a").alias("word1"), F.col("b").alias("word2")).agg(F.sum("n").alias("occurrences"))
    firsts = pairs.groupBy("word1").agg(F.sum("occurrences").alias("r"))
    seconds = pairs.groupBy("word2").agg(F.sum("occurrences").alias("c"))
    everything = pairs.agg(F.sum("occurrences").alias("n"))
    cells = pairs.join(firsts, "word1").join(seconds, "word2").crossJoin(F.broadcast(everything))  # one row

    def part(seen: str, row: str, column: str) -> str:
        return f"if({seen} = 0, 0D, ({seen}) * ln(({seen}) * cast(n AS DOUBLE) / (cast({row} AS DOUBLE) * ({column}))))"

    score = " + ".join(
        [
            part("occurrences", "r", "c"),
            part("r - occurrences", "r", "n - c"),
            part("c - occurrences", "(n - r)", "c"),
            part("n - r - c + occurrences", "(n - r)", "n - c"),
        ]
    )
    scored = cells.where("cast(occurrences AS DOUBLE) * n > cast(r AS DOUBLE) * c").withColumn("score", F.expr(f"2 * ({score})"))
    return scored.where(F.col("score") > least_score).select("word1", "word2", "occurrences", "score")


def review_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs that stand together in reviews far more often than chance."""
    texts = distinct_texts(reviews(spark, folder)).select("rows", word_tokens(F.col("review_text")).alias("words"))
    return collocations(texts, STOP_WORDS)


COLLOCATIONS_SQL = r"""
WITH t AS (SELECT row_number() OVER () AS id, list_filter(regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+|[^\p{L}\p{N}\s]'),
    lambda w: regexp_full_match(w, '[\p{L}\p{N}]+')) AS w FROM reviews WHERE review_text IS NOT NULL),
stops AS (SELECT unnest(['a','an','the','and','or','but','of','to','in','on','for','with','is','was','it','this','my','i']) AS s),
known AS (SELECT DISTINCT unnest(w) AS k FROM t EXCEPT SELECT s FROM stops),
forms AS (SELECT k, CASE WHEN k LIKE '%s' AND k NOT LIKE '%ss' AND k[:-2] IN (SELECT k FROM known) THEN k[:-2] ELSE k END AS f FROM known),
raw AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM t WHERE len(w) > 1),
pairs AS (SELECT x.f AS word1, y.f AS word2, count(*) AS o FROM raw JOIN forms x ON x.k = p[1] JOIN forms y ON y.k = p[2] GROUP BY ALL),
m AS (SELECT *, sum(o) OVER (PARTITION BY word1)::DOUBLE AS r, sum(o) OVER (PARTITION BY word2)::DOUBLE AS c, sum(o) OVER ()::DOUBLE AS n FROM pairs),
cells AS (SELECT word1, word2, o, r * c / n AS e,
  unnest([o, r - o, c - o, n - r - c + o]) AS seen, unnest([r * c / n, r * (n - c) / n, (n - r) * c / n, (n - r) * (n - c) / n]) AS due FROM m)
SELECT word1, word2, o::BIGINT AS occurrences, 2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / due) ELSE 0 END) AS score
FROM cells WHERE o > e GROUP BY word1, word2, o HAVING score > 30
"""


def lexicon_score(text: Column, positive: list[str], negative: list[str]) -> Column:
    """Positive minus negative word occurrences (substrings, non-overlapping) in the lower-cased text."""
    low = F.lower(text)
    score = F.lit(0)
    for w in positive:
        score = score + count_substring(low, w)
    for w in negative:
        score = score - count_substring(low, w)
    return score.cast("int")


def sentiment_label(score: Column) -> Column:
    """'positive' above 1, 'negative' below -1, else 'neutral'."""
    return F.when(score > 1, "positive").when(score < -1, "negative").otherwise("neutral")


def review_lexicon_sentiment(
    spark: SparkSession, folder: str, positive: list[str] | None = None, negative: list[str] | None = None
) -> DataFrame:
    """Rule-based sentiment of each distinct review text."""
    pos = positive or POSITIVE_WORDS
    neg = negative or NEGATIVE_WORDS
    texts = distinct_texts(reviews(spark, folder)).withColumn("score", lexicon_score(F.col("review_text"), pos, neg))
    return texts.select("review_text", "score", sentiment_label(F.col("score")).alias("sentiment"), "rows")


def clean_text(text: Column, stop_words: list[str] | None = None) -> Column:
    """Strip ASCII punctuation, lower-case, split on white space, drop stop words, join with spaces."""
    stops = stop_words if stop_words is not None else STOP_WORDS
    words = F.filter(F.split(F.lower(strip_punctuation(text)), WHITESPACE), lambda w: F.length(w) > 0)
    if stops:
        words = F.filter(words, lambda w: ~w.isin(stops))
    return F.array_join(words, " ")


def review_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised text and word count of each distinct review text."""
    texts = distinct_texts(reviews(spark, folder)).withColumn("clean_text", clean_text(F.col("review_text")))
    n_words = F.when(F.col("clean_text") == "", F.lit(0)).otherwise(F.size(F.split("clean_text", " ")))
    return texts.select("review_text", "clean_text", n_words.cast("int").alias("n_words"))


@batch_udf("string")
def stem_words(words: pd.Series) -> pd.Series:
    """Porter stem of each word."""
    return words.map(porter_stem)


@batch_udf("array<string>")
def stem_token_lists(tokens: pd.Series) -> pd.Series:
    """Porter stems of each token list, order kept."""
    return tokens.map(lambda ts: [porter_stem(t) for t in ts] if ts is not None else None)


def review_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Porter stem of every distinct word of the normalised reviews, with its occurrences."""
    texts = distinct_texts(reviews(spark, folder)).withColumn("clean_text", clean_text(F.col("review_text")))
    words = texts.select("rows", F.explode(F.split("clean_text", " ")).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.sum("rows").alias("occurrences"))
    return counts.select("word", stem_words(F.col("word")).alias("stem"), "occurrences")


def stemmed_documents(df: DataFrame, text: str = "review_text") -> DataFrame:
    """Normalised, stemmed token lists (one-character stems dropped) per distinct text, with row counts."""
    texts = distinct_texts(df, text).withColumn("clean_text", clean_text(F.col(text)))
    words = F.filter(F.split("clean_text", " "), lambda w: F.length(w) > 0)
    stems = stem_token_lists(words)
    return texts.select(text, "rows", F.filter(stems, lambda w: F.length(w) > 1).alias("terms"))


def document_frequency_vocabulary(docs: DataFrame, size: int = 1000) -> DataFrame:
    """The ``size`` terms found in the most documents (ties to the smaller term), indexed from 0."""
    per_term = docs.select("rows", F.explode(F.array_distinct("terms")).alias("word")).groupBy("word").agg(
        F.sum("rows").alias("doc_freq")
    )
    top = top_n(per_term, size, [F.col("doc_freq").desc(), F.col("word").asc()], rank_name="__r")
    return top.select((F.col("__r") - 1).cast("int").alias("index"), "word", F.col("doc_freq").cast("bigint"))


def binary_vectors(docs: DataFrame, vocabulary: list[str], input_col: str = "terms", output_col: str = "features") -> DataFrame:
    """Binary bag-of-words vectors over a fixed vocabulary (sparse, JVM-side)."""
    from pyspark.ml.feature import CountVectorizerModel

    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=input_col, outputCol=output_col, binary=True)
    return model.transform(docs)


def review_bag_of_words(spark: SparkSession, folder: str, size: int = 1000, table: str = "review_bag_of_words_vectors") -> DataFrame:
    """Vocabulary of binary review vectors; every distinct review text's vector is stored in ``table``."""
    docs = stemmed_documents(reviews(spark, folder))
    vocab = document_frequency_vocabulary(docs, size)
    words = [r.word for r in vocab.orderBy("index").collect()]
    replace_table(binary_vectors(docs, words).select("review_text", "rows", "features"), table)
    return vocab


def truth_class(overall: Column) -> Column:
    """Star-rating class: positive from 4, negative up to 2, else neutral."""
    return F.when(overall >= 4, "positive").when(overall <= 2, "negative").otherwise("neutral")


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    rows = reviews(spark, folder).where(F.col("overall").isNotNull() & F.col("review_text").isNotNull())
    texts = distinct_texts(rows).withColumn("score", lexicon_score(F.col("review_text"), POSITIVE_WORDS, NEGATIVE_WORDS))
    by_text = rows.groupBy("review_text", "overall").agg(F.count(F.lit(1)).alias("n"))
    return by_text.join(texts.select("review_text", "score"), "review_text").select(
        truth_class(F.col("overall")).alias("truth"), "score", sentiment_label(F.col("score")).alias("predicted"), "n"
    )


def review_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based sentiment against star-rating classes: per-class and averaged quality."""
    return classification_report(_scored(spark, folder), "truth", "predicted", CLASSES, weight="n")


def sentiment_ranking_value(cls: str) -> Column:
    """Ranking value of the lexicon score for one class's one-against-rest AUC."""
    s = F.col("score")
    return {"positive": s, "negative": -s, "neutral": -F.abs(s)}[cls]


def review_sentiment_auc(spark: SparkSession, folder: str) -> DataFrame:
    """One-against-rest AUC of the lexicon score per star class and their mean."""
    scored = _scored(spark, folder)
    return one_vs_rest_auc(scored, "truth", CLASSES, sentiment_ranking_value)


def review_star_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per star rating (1 to 5 always listed), shares and the high and low shares."""
    rows = reviews(spark, folder).where(F.col("overall").isNotNull())
    counts = rows.groupBy("overall").agg(F.count(F.lit(1)).alias("count"))
    stars = spark.createDataFrame([(float(s),) for s in range(1, 6)], "overall double")
    every = stars.join(counts, "overall", "full").fillna(0, ["count"])
    totals = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("overall") >= 4).alias("high"),
        F.count_if(F.col("overall") <= 2).alias("low"),
    )
    return every.crossJoin(totals).select(
        "overall",
        F.col("count").cast("bigint"),
        F.try_divide(F.col("count").cast("double"), F.col("total")).alias("share"),
        F.try_divide(F.col("high").cast("double"), F.col("total")).alias("share_high"),
        F.try_divide(F.col("low").cast("double"), F.col("total")).alias("share_low"),
    )


def review_product_reviewers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact review count per product, and its distinct reviewers, estimated where there are more than 100."""
    rows = reviews(spark, folder)
    reviewers = distinct_estimates(rows, "asin", "reviewer_id", "approx_reviewers").withColumnRenamed("asin", "product")
    counts = rows.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.join(reviewers, F.col("asin").eqNullSafe(F.col("product"))).select("asin", "reviews", "approx_reviewers")


def review_sentiment_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of positive, neutral and negative reviews per product by the rule-based sentiment."""
    score = lexicon_score(F.col("review_text"), POSITIVE_WORDS, NEGATIVE_WORDS)
    labelled = reviews(spark, folder).where(F.col("review_text").isNotNull()).select("asin", sentiment_label(score).alias("sentiment"))
    return labelled.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[(F.count_if(F.col("sentiment") == c) / F.count(F.lit(1))).alias(f"{c}_share") for c in ("positive", "neutral", "negative")],
    )


def row_hash(df: DataFrame, seed: int) -> Column:
    """Seeded 64-bit hash of a row's full content (layout- and order-independent)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def sample_exact(df: DataFrame, n: int, seed: int = SAMPLE_SEED, buckets: int = 1 << 16) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash of each row.

    One aggregation counts rows per hash bucket; every bucket wholly below
    the cut is kept, and only the bucket the cut falls in is sorted to take
    its exact share.  No step sorts or gathers the whole table.
    """
    hashed = df.withColumn("__h", row_hash(df, seed)).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - 16))
    hashed = hashed.withColumn("__b", F.pmod(F.col("__b"), F.lit(buckets)))
    counts = hashed.groupBy("__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    cut = counts.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0)))
    full = cut.where(F.col("__before") + F.col("__c") <= n).select("__b")
    edge = cut.where((F.col("__before") < n) & (F.col("__before") + F.col("__c") > n)).select(
        "__b", (F.lit(n) - F.col("__before")).alias("__need")
    )
    kept = hashed.join(F.broadcast(full), "__b", "left_semi")
    partial = hashed.join(F.broadcast(edge), "__b")
    order = ["__h", *df.columns]
    partial = global_row_number(partial, order, name="__rn").where(F.col("__rn") <= F.col("__need"))
    return kept.select(*df.columns).unionByName(partial.select(*df.columns))


def reviews_sample(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``n`` reviews (or all) chosen by a seeded hash of each row."""
    return sample_exact(reviews(spark, folder), n, seed)


# Field names of the raw JSON-lines review export and their declared types.
RAW_REVIEW_SCHEMA = StructType(
    [
        StructField("reviewerID", StringType()),
        StructField("asin", StringType()),
        StructField("reviewerName", StringType()),
        StructField("overall", DoubleType()),
        StructField("summary", StringType()),
        StructField("reviewText", StringType()),
        StructField("unixReviewTime", LongType()),
    ]
)


def load_review_files(spark: SparkSession, path: str, table: str = "reviews_loaded", quarantine: str = "reviews_malformed") -> DataFrame:
    """Read gzip JSON-lines review chunks with the declared schema and store the complete reviews.

    Malformed lines go to the ``quarantine`` table with their file name; kept
    reviews need a rating and a text (an empty text stays).
    """
    from tabkit.sources.tables import read_jsonl

    raw = read_jsonl(spark, path, RAW_REVIEW_SCHEMA).withColumn("file_name", F.col("_metadata.file_path"))
    raw = raw.persist()
    try:
        bad = raw.where(F.col("_corrupt_record").isNotNull()).select("file_name", F.col("_corrupt_record").alias("line"))
        replace_table(bad, quarantine)
        good = raw.where(F.col("_corrupt_record").isNull()).select(
            "overall",
            F.col("reviewerName").alias("reviewer_name"),
            F.col("reviewText").alias("review_text"),
            "summary",
        ).where(F.col("overall").isNotNull() & F.col("review_text").isNotNull())
        return replace_table(good, table)
    finally:
        raw.unpersist()


VOCABULARY_SQL = r"""
SELECT review_text, len(list_distinct(regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+|[^\p{L}\p{N}\s]')))::INT
  AS vocabulary, count(*) AS rows
FROM reviews WHERE review_text IS NOT NULL GROUP BY review_text
"""

TOP_BIGRAMS_SQL = r"""
WITH t AS (SELECT regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+|[^\p{L}\p{N}\s]') AS t FROM reviews
  WHERE review_text IS NOT NULL),
b AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram FROM t WHERE len(t) > 1)
SELECT row_number() OVER (ORDER BY count(*) DESC, bigram)::INT AS rank, bigram, count(*) AS count
FROM b GROUP BY bigram QUALIFY rank <= 10
"""

TERM_WEIGHTS_SQL = r"""
WITH w AS (SELECT unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{N}]+')) AS word FROM reviews
  WHERE review_text IS NOT NULL),
c AS (SELECT word, count(*) AS count FROM w
  WHERE word NOT IN ('a','an','the','and','or','but','of','to','in','on','for','with','is','was','it','this','my','i')
  GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count, count / max(count) OVER () AS weight
FROM c QUALIFY rank <= 100
"""

LEXICON_SENTIMENT_SQL = """
WITH t AS (SELECT review_text, lower(review_text) AS s, count(*) AS rows FROM reviews WHERE review_text IS NOT NULL
  GROUP BY review_text),
c AS (SELECT review_text, rows, ({pos}) - ({neg}) AS score FROM t)
SELECT review_text, score::INT AS score,
  CASE WHEN score > 1 THEN 'positive' WHEN score < -1 THEN 'negative' ELSE 'neutral' END AS sentiment, rows FROM c
""".format(
    pos=" + ".join(f"(length(s) - length(replace(s, '{w}', ''))) // {len(w)}" for w in POSITIVE_WORDS),
    neg=" + ".join(f"(length(s) - length(replace(s, '{w}', ''))) // {len(w)}" for w in NEGATIVE_WORDS),
)

PREPROCESS_SQL = r"""
WITH t AS (SELECT DISTINCT review_text FROM reviews WHERE review_text IS NOT NULL),
w AS (SELECT review_text, list_filter(string_split_regex(lower(regexp_replace(review_text,
  '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g')), '\s+'),
  lambda x: x <> '' AND x NOT IN ('a','an','the','and','or','but','of','to','in','on','for','with','is','was','it',
  'this','my','i')) AS words FROM t)
SELECT review_text, array_to_string(words, ' ') AS clean_text, len(words)::INT AS n_words FROM w
"""

STAR_COUNTS_SQL = """
WITH r AS (SELECT overall FROM reviews WHERE overall IS NOT NULL),
tot AS (SELECT count(*) AS total, count(*) FILTER (WHERE overall >= 4) AS high, count(*) FILTER (WHERE overall <= 2) AS low FROM r),
c AS (SELECT overall, count(*) AS count FROM r GROUP BY overall),
s AS (SELECT unnest([1.0, 2.0, 3.0, 4.0, 5.0])::DOUBLE AS overall),
a AS (SELECT coalesce(s.overall, c.overall) AS overall, coalesce(c.count, 0) AS count FROM s FULL JOIN c ON s.overall = c.overall)
SELECT overall, count, count / total AS share, high / total AS share_high, low / total AS share_low FROM a, tot
"""

SENTIMENT_BY_PRODUCT_SQL = f"""
WITH t AS ({LEXICON_SENTIMENT_SQL}), r AS (SELECT asin, lower(review_text) AS x FROM reviews WHERE review_text IS NOT NULL),
l AS (SELECT DISTINCT lower(review_text) AS x, sentiment FROM t)
SELECT asin, count(*) AS reviews, (count(*) FILTER (WHERE sentiment = 'positive')) / count(*) AS positive_share,
  (count(*) FILTER (WHERE sentiment = 'neutral')) / count(*) AS neutral_share,
  (count(*) FILTER (WHERE sentiment = 'negative')) / count(*) AS negative_share
FROM r JOIN l USING (x) GROUP BY asin
"""
