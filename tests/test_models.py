"""Model jobs: photo preparation against NumPy, and held-out quality of the fitted models."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabkit.operators.neural import MIN_TASK_ROWS, NetSetting, init_setting, spread_rows
from tabkit.plans import listing_neural as LN
from tabkit.plans import review_models as RM
from tests.oracle import duckdb_result


def _resize(img: np.ndarray, size: int = 8) -> np.ndarray:
    h, w, c = img.shape
    out = np.zeros((size, size, c))
    for dy in range(size):
        sy = min(max((dy + 0.5) * h / size - 0.5, 0), h - 1)
        y0 = int(np.floor(sy))
        y1 = min(y0 + 1, h - 1)
        wy = sy - y0
        for dx in range(size):
            sx = min(max((dx + 0.5) * w / size - 0.5, 0), w - 1)
            x0 = int(np.floor(sx))
            x1 = min(x0 + 1, w - 1)
            wx = sx - x0
            top = img[y0, x0] * (1 - wx) + img[y0, x1] * wx
            bottom = img[y1, x0] * (1 - wx) + img[y1, x1] * wx
            out[dy, dx] = top * (1 - wy) + bottom * wy
    return out


def test_photo_prepare_matches_numpy(spark, odd):
    prepared, rejected = LN.prepare_photos(spark.read.parquet(f"{odd}/listing_photos.parquet"),
                                           spark.read.parquet(f"{odd}/listings.parquet"))
    got = prepared.toPandas().set_index("photo_id")
    raw = duckdb_result(odd, "SELECT * FROM listing_photos")
    prices = duckdb_result(odd, "SELECT listing_id, max(price) AS price FROM listings WHERE price IS NOT NULL GROUP BY 1")
    raw = raw.merge(prices, on="listing_id", how="left")
    usable = raw[(raw.channels == 3) & (raw.pixels.map(len) == raw.height * raw.width * 3) & raw.price.notna()]
    assert set(got.index) == set(usable.photo_id)
    assert len(rejected.toPandas()) == len(raw) - len(usable)
    for _, r in usable.head(60).iterrows():
        img = np.asarray(r.pixels, dtype=float).reshape(r.height, r.width, 3)
        exp = _resize(img).flatten() / 255.0
        assert np.allclose(np.asarray(got.loc[r.photo_id, "pixels"], dtype=float), exp, atol=1e-6)
        if r.height == 8 and r.width == 8:
            assert np.allclose(exp * 255.0, img.flatten())
    means = LN.channel_means(prepared).toPandas().set_index("photo_id")
    first = usable.photo_id.iloc[0]
    px = np.asarray(got.loc[first, "pixels"], dtype=float).reshape(64, 3)
    assert np.allclose(means.loc[first, ["mean_c0", "mean_c1", "mean_c2"]].to_numpy(float), px.mean(axis=0))


@pytest.fixture(scope="module")
def network(spark, sf001):
    return LN.fit_price_network(spark, sf001)


def test_network_beats_spread(spark, sf001, network):
    curve, test_rmse, _, rows, _, _ = network
    test_prices = rows.where(F.col("split") == "test").select("price").toPandas().price
    assert test_rmse < test_prices.std()
    assert [e for e, _, _ in curve] == list(range(1, len(curve) + 1))
    assert len(curve) in LN.EPOCHS


def test_photo_model_and_fusion(spark, sf001):
    photos = LN.listing_photo_price_model(spark, sf001).toPandas()
    rmse = np.sqrt(((photos.price - photos.predicted) ** 2).mean())
    assert rmse < photos.price.std()
    fused = LN.listing_price_late_fusion(spark, sf001).toPandas()
    assert fused.listing_id.is_unique

    def r(col):
        return np.sqrt(((fused.price - fused[col]) ** 2).mean())

    assert r("pred_fused") <= 1.05 * min(r("pred_tabular"), r("pred_image"))


def test_fusion_trains_both_models_side_by_side(spark, tmp_path, monkeypatch):
    # made-up listings and untrained networks; each fit waits until the other has begun
    rows = spark.range(40).selectExpr("id AS listing_id", "100D + id AS price", "array(id / 40D, id % 7 / 7D) AS x")
    rows = rows.withColumn("split", F.when(F.col("listing_id") < 20, "valid").otherwise("test"))
    rows.select("listing_id", "price").write.parquet(f"{tmp_path}/listings.parquet")
    both = Barrier(2, timeout=60)

    def fit(*before):
        both.wait()
        return *before, init_setting(NetSetting([2, 4, 1], 0.1, 8), len(before)), rows, 100.0, 10.0

    monkeypatch.setattr(LN, "fit_price_network", lambda *_: fit([], None))
    monkeypatch.setattr(LN, "fit_photo_model", lambda *_: fit())
    assert {r.listing_id for r in LN.listing_price_late_fusion(spark, str(tmp_path)).collect()} == set(range(20, 40))


def test_sentiment_classifier_quality(spark, sf001):
    got = RM.review_sentiment_classifier(spark, sf001).toPandas().set_index("class")
    assert got.loc["macro", "auc"] >= 0.7
    support = got.loc[["negative", "neutral", "positive"], "support"]
    majority_share = support.max() / support.sum()
    # always predicting the largest class gives weighted F1 = share · (2·share / (1 + share))
    baseline = majority_share * 2 * majority_share / (1 + majority_share)
    assert got.loc["weighted", "f1"] > baseline


def test_split_rows_exact_sizes(spark):
    # made-up rows with exact duplicates
    df = spark.createDataFrame([(i % 7, "x") for i in range(100)], "a int, b string")
    got = RM.split_rows(df).groupBy("split").count().toPandas().set_index("split")["count"].to_dict()
    assert got == {"train": 60, "valid": 20, "test": 20}


def test_word_vectors_and_neighbours(spark, sf001):
    vectors = RM.train_word_vectors(RM.review_tokens(spark, sf001))
    assert len(vectors.first().vector) == RM.VECTOR_SIZE
    near = RM.nearest_words(vectors, RM.POSITIVE_WORDS, 3).toPandas()
    assert (near.groupby("seed").size() <= 3).all()
    assert (near.word != near.seed).all()
    mapped = RM.review_neighbour_map(spark, sf001).toPandas()
    assert mapped.groupby("seed").size().max() <= RM.SIMILAR_K + 1
    assert not pd.isna(mapped[["x", "y"]]).any().any()


def test_resize_of_many_photos_is_vectorised(spark):
    # made-up photos, one with a missing pixel
    df = spark.createDataFrame([(4, 2, list(range(24))), (1, 1, [9, None, 7])], "h int, w int, p array<int>")
    resized = df.select("h", LN.resize_bilinear(F.col("p"), F.col("h"), F.col("w")).alias("r"))
    assert "ArrowEvalPython" in resized._jdf.queryExecution().executedPlan().toString()
    got = {r.h: r.r for r in resized.collect()}
    assert np.allclose(got[4], _resize(np.arange(24.0).reshape(4, 2, 3)).flatten())
    assert got[1] == [9.0, None, 7.0] * 64


def test_photos_of_one_file_are_resized_by_many_tasks(spark):
    # made-up photos of two shapes, mixed
    shapes = [(2, 2), (1, 3), (2, 2), (1, 3)]
    photos = spark.createDataFrame(
        [(i, i, h, w, 3, [i * 7 + j for j in range(h * w * 3)]) for i, (h, w) in enumerate(shapes)],
        "photo_id long, listing_id long, height int, width int, channels int, pixels array<int>",
    ).coalesce(1)
    prepared, _ = LN.prepare_photos(photos, spark.range(4).selectExpr("id AS listing_id", "1.0D AS price"))
    assert "REPARTITION_BY_COL" in prepared._jdf.queryExecution().executedPlan().toString()
    for r in prepared.collect():
        h, w = shapes[r.photo_id]
        image = np.arange(h * w * 3.0).reshape(h, w, 3) + r.photo_id * 7
        assert np.allclose(r.pixels, _resize(image).flatten() / 255.0, atol=1e-6)


def test_training_rows_of_one_file_are_spread_over_tasks(spark):
    rows = spark.range(3 * MIN_TASK_ROWS).coalesce(1)
    spread = spread_rows(rows, "id")
    sizes = spread.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) == min(3, spark.sparkContext.defaultParallelism)
    assert sizes.sum() == 3 * MIN_TASK_ROWS
    assert spread_rows(spark.range(10).coalesce(1), "id").rdd.getNumPartitions() == 1
