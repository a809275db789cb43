"""Photo features: plain loops on small photos, stripes told apart, and prices explained by them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabkit.plans import listing_neural, listing_photo_features as P


def looped(image: np.ndarray) -> list[float]:
    out = [image[:, :, c].mean() for c in range(3)]
    for scale in range(P.SCALES):
        if scale:
            half = np.zeros((image.shape[0] // 2, image.shape[1] // 2, 3))
            for y in range(half.shape[0]):
                for x in range(half.shape[1]):
                    half[y, x] = image[2 * y : 2 * y + 2, 2 * x : 2 * x + 2].mean(axis=(0, 1))
            image = half
        h, w, _ = image.shape
        for f in P.FILTERS:
            up, down = np.zeros(3), np.zeros(3)
            for y in range(h):
                for x in range(w):
                    around = [[image[min(max(y + i, 0), h - 1), min(max(x + j, 0), w - 1)] for j in (-1, 0, 1)] for i in (-1, 0, 1)]
                    answer = (np.array(around) * f[:, :, None]).sum(axis=(0, 1))
                    up += np.maximum(answer, 0)
                    down += np.maximum(-answer, 0)
            out += [*(up / (h * w)), *(down / (h * w))]
    return out


def photo_rows(spark, images):
    rows = [(i, 7, 8, 8, 3, [int(v) for v in m.ravel()]) for i, m in enumerate(images)]
    return spark.createDataFrame(rows, "photo_id bigint, listing_id bigint, height int, width int, channels int, pixels array<int>")


def test_equals_plain_loops_and_tells_stripes_apart(spark):
    """Made-up photos of noise, of one colour, and of upright and level stripes."""
    rng = np.random.default_rng(6)
    upright = np.zeros((8, 8, 3), int)
    upright[:, ::2] = 200
    images = [rng.integers(0, 256, (8, 8, 3)), np.full((8, 8, 3), 90), upright, upright.transpose(1, 0, 2), upright]
    got = [np.array(r.features) for r in P.photo_features(photo_rows(spark, images)).orderBy("photo_id").collect()]
    for image, features in zip(images, got):
        assert np.allclose(features, looped(image / 255), atol=1e-6)
    assert not np.allclose(got[2], got[3], atol=0.01)
    assert (got[2] == got[4]).all()


def test_unusable_photos(spark):
    good = photo_rows(spark, [np.ones((8, 8, 3))])
    gaps = [good.withColumn(c, F.lit(None).cast(t)) for c, t in (("channels", "int"), ("height", "int"), ("pixels", "array<int>"))]
    grey, short = good.withColumn("channels", F.lit(1)), good.withColumn("pixels", F.slice("pixels", 1, 5))
    empty = good.withColumn("height", F.lit(0)).withColumn("pixels", F.slice("pixels", 1, 0))
    for bad in (*gaps, grey, short, empty, good.limit(0)):
        assert P.photo_features(bad).count() == 0


def test_explain_prices_as_well_as_pixels(spark, data_root):
    """Least squares on features errs no more on unseen photos than least squares on all pixels."""
    folder = f"{data_root}/sf0.1"
    photos = spark.read.parquet(f"{folder}/listing_photos.parquet")
    stored = P.listing_photo_features(spark, folder)
    assert stored.count() == P.photo_features(photos).count()
    prepared, _ = listing_neural.prepare_photos(photos, spark.read.parquet(f"{folder}/listings.parquet"))
    rows = prepared.join(stored.select("photo_id", "features"), "photo_id").toPandas().sort_values("photo_id")
    price = rows.price.to_numpy(float)
    train = rows.listing_id.to_numpy() % 4 > 0

    def unexplained(column):
        x = np.column_stack([np.ones(len(rows)), np.vstack(rows[column])])
        fit = np.linalg.lstsq(x[train], price[train], rcond=None)[0]
        return ((price - x @ fit)[~train] ** 2).mean() / price[~train].var()

    assert unexplained("features") <= min(0.2, unexplained("pixels"))


def test_photos_of_one_file_are_filtered_by_many_tasks(spark):
    photos = spark.createDataFrame(
        [(1, 1, 1, 1, 3, [1, 2, 3])], "photo_id long, listing_id long, height int, width int, channels int, pixels array<int>"
    ).coalesce(1)
    assert "REPARTITION_BY_COL" in P.photo_features(photos)._jdf.queryExecution().executedPlan().toString()
