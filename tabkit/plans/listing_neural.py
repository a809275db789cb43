"""Neural price models: a tabular network, a photo regression head and their late fusion.

Listing photos arrive as decoded pixel arrays.  Preparation rejects unusable
photos (with a reason), resizes the rest bilinearly to 8 × 8 × 3 with
NumPy inside the tasks, scales them to 0–1 and stores
the tensors with their shape.  Networks train data-parallel
(:mod:`tabkit.operators.neural`); all splits hash the listing id, so a
listing and its photos always land in the same part and the tabular and
photo models share one split.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.linear import fit_ols
from tabkit.operators.neural import NetSetting, init_setting, predict, spread_rows, squared_errors, train_epoch
from tabkit.plans.listing_features import assign_split
from tabkit.plans.listing_models import NUMERIC_FEATURES, side_by_side
from tabkit.plans.listings import listings
from tabkit.sources.tables import read_table, replace_table

SEED = 42
SPLITS = [("train", 0.6), ("valid", 0.2), ("test", 0.2)]
CANVAS = 8
CHANNELS = 3
RATES = [0.001, 0.005, 0.01, 0.05]
EPOCHS = [5, 10, 15, 20, 25]
BATCH_SIZES = [2**k for k in range(4, 13)]
HIDDEN = 64
L2 = 0.001
DROPOUT = 0.3
PHOTO_HIDDEN = [256, 128]
PHOTO_DROPOUT = 0.5
PHOTO_RATE = 0.001
PHOTO_BATCH = 32
PHOTO_MAX_EPOCHS = 30
MAX_CATEGORY_LEVELS = 10_000
CATEGORIES = ["room_type", "neighbourhood_cleansed"]


def listing_prices(raw: DataFrame) -> DataFrame:
    """Largest non-null price per listing."""
    return raw.where(F.col("price").isNotNull()).groupBy("listing_id").agg(F.max("price").alias("price"))


def split_listings(df: DataFrame) -> DataFrame:
    """60/20/20 train, validation and test parts by listing id."""
    return assign_split(df, "listing_id", SPLITS, SEED)


# ---------------------------------------------------------------- tabular network


def _levels(train: DataFrame, column: str) -> list[str]:
    values = [r[0] for r in train.select(column).where(F.col(column).isNotNull()).distinct().collect()]
    if len(values) > MAX_CATEGORY_LEVELS:
        raise ValueError(f"{column} has {len(values)} levels, over the cap of {MAX_CATEGORY_LEVELS}")
    return sorted(values)


def tabular_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, float, float]:
    """Standardised feature arrays for priced listing rows, with split; returns persisted rows, price mean and deviation."""
    raw = listings(spark, folder).where(F.col("price").isNotNull())
    raw = raw.withColumn("cleaning_fee", F.coalesce("cleaning_fee", F.lit(0.0)))
    used = ["listing_id", "split", "price", *NUMERIC_FEATURES, *CATEGORIES]
    rows = spread_rows(split_listings(raw).select(used), "listing_id").persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in NUMERIC_FEATURES],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in NUMERIC_FEATURES],
        F.avg("price").alias("m_price"),
        F.stddev_samp("price").alias("s_price"),
    ).collect()[0]
    parts: list[Column] = []
    for c in NUMERIC_FEATURES:
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        filled = F.coalesce(F.col(c).cast("double"), F.lit(mean))
        parts.append((filled - F.lit(mean)) / F.lit(sd) if sd > 0 else filled - F.lit(mean))
    for cat in CATEGORIES:
        levels = _levels(train, cat)
        ind = [(F.col(cat) == F.lit(v)).cast("double") for v in levels]
        # standardise indicators by their training share
        shares = train.agg(*[F.avg(F.coalesce(e, F.lit(0.0))).alias(f"p{i}") for i, e in enumerate(ind)]).collect()[0]
        for i, e in enumerate(ind):
            p = shares[f"p{i}"] or 0.0
            sd = math.sqrt(p * (1 - p))
            e = F.coalesce(e, F.lit(0.0))
            parts.append((e - F.lit(p)) / F.lit(sd) if sd > 0 else e - F.lit(p))
    mean_p, sd_p = float(stats["m_price"]), float(stats["s_price"] or 1.0)
    out = rows.select(
        "listing_id",
        "split",
        "price",
        F.array(*parts).alias("x"),
        ((F.col("price") - F.lit(mean_p)) / F.lit(sd_p)).alias("y"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    rows.unpersist()
    return out, mean_p, sd_p


def fit_price_network(spark: SparkSession, folder: str):
    """Held-out search over learning rate, epochs and batch size for the one-hidden-layer network.

    All rate × batch settings train side by side; the state after 5, 10, …
    25 epochs stands for the settings with that many epochs.  Returns the
    per-epoch losses of the winner, its test RMSE, the winning network and
    the prepared rows.
    """
    rows, mean_p, sd_p = tabular_rows(spark, folder)
    train = rows.where(F.col("split") == "train")
    width = len(rows.select("x").first()[0])
    settings = [
        init_setting(NetSetting([width, HIDDEN, 1], rate, batch, L2, DROPOUT), SEED)
        for rate in RATES
        for batch in BATCH_SIZES
    ]
    history: dict[tuple[int, int], dict[str, float]] = {}
    snapshots: dict[tuple[int, int], NetSetting] = {}
    for epoch in range(1, max(EPOCHS) + 1):
        settings = train_epoch(train, "x", "y", settings, epoch, SEED)
        errors = squared_errors(rows, "x", "y", "split", settings, scale=sd_p)
        for k in range(len(settings)):
            history[(k, epoch)] = {
                part: errors[(k, part)][0] / errors[(k, part)][1] for part in ("train", "valid", "test") if (k, part) in errors
            }
            if epoch in EPOCHS:
                snapshots[(k, epoch)] = settings[k]
    best = None
    for ri, rate in enumerate(RATES):
        for epochs in EPOCHS:
            for bi, batch in enumerate(BATCH_SIZES):
                k = ri * len(BATCH_SIZES) + bi
                loss = history[(k, epochs)].get("valid", math.inf)
                if best is None or loss < best[0]:
                    best = (loss, k, epochs)
    _, k, epochs = best
    curve = [
        (e, history[(k, e)].get("train"), history[(k, e)].get("valid")) for e in range(1, epochs + 1)
    ]
    test_rmse = math.sqrt(history[(k, epochs)]["test"]) if "test" in history[(k, epochs)] else None
    return curve, test_rmse, snapshots[(k, epochs)], rows, mean_p, sd_p


def listings_price_network(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch losses of the best network of the held-out search, with its test RMSE."""
    curve, test_rmse, _, rows, _, _ = fit_price_network(spark, folder)
    rows.unpersist()
    data = [(e, tr, va, test_rmse) for e, tr, va in curve]
    return spark.createDataFrame(data, "epoch int, train_loss double, valid_loss double, test_rmse double")


# ---------------------------------------------------------------- photos


def resize_bilinear(pixels: Column, height: Column, width: Column, size: int = CANVAS, channels: int = CHANNELS) -> Column:
    """Bilinear resize of a row-major (h, w, c) pixel array to (size, size, c) with half-pixel centres.

    Missing pixels leave gaps in what they would have been part of.
    """

    def source(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The two source positions of each target position, and the weight of the second."""
        place = np.clip((np.arange(size) + 0.5) * length / size - 0.5, 0.0, length - 1)
        first = np.floor(place).astype(int)
        return first, np.minimum(first + 1, length - 1), place - first

    def corners(h: int, w: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        (y0, y1, wy), (x0, x1, wx) = source(h), source(w)
        at = [((y[:, None] * w + x)[:, :, None] * channels + np.arange(channels)).ravel() for y in (y0, y1) for x in (x0, x1)]
        return at, np.repeat(wy, size * channels), np.tile(np.repeat(wx, channels), size)

    @F.pandas_udf("array<double>")
    def resize(photos: pd.Series, heights: pd.Series, widths: pd.Series) -> pd.Series:
        out = pd.Series(index=photos.index, dtype=object)
        for shape, alike in photos.groupby([heights, widths]):
            at, wy, wx = corners(*shape)
            read = np.concatenate(at)
            pixels = np.array([photo[read] for photo in alike], dtype=float).reshape(len(alike), len(at), -1)
            a, b, c, d = pixels.transpose(1, 0, 2)
            resized = (a * (1 - wx) + b * wx) * (1 - wy) + (c * (1 - wx) + d * wx) * wy
            out[alike.index] = pd.Series(list(resized), index=alike.index, dtype=object)
        return out

    return F.transform(resize(pixels, height, width), lambda v: F.nanvl(v, F.lit(None).cast("double")))


def prepare_photos(photos: DataFrame, raw_listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepared photo tensors (8 × 8 × 3 scaled to 0–1, with price) and the rejected photos with a reason."""
    priced = listing_prices(raw_listings)
    reason = (
        F.when(F.col("channels") != CHANNELS, F.lit("channels"))
        .when(F.size("pixels") != F.col("height") * F.col("width") * CHANNELS, F.lit("pixel_count"))
        .when(F.col("price").isNull(), F.lit("no_price"))
    )
    # photos compress well, so a file that one task reads can hold far more than one task should resize
    checked = photos.repartition("listing_id").join(priced, "listing_id", "left").withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select("photo_id", "listing_id", "reason")
    usable = checked.where(F.col("reason").isNull())
    resized = resize_bilinear(F.col("pixels"), F.col("height"), F.col("width"))
    scaled = usable.withColumn("__scaled", F.transform(resized, lambda v: (v / 255.0).cast("float")))
    prepared = scaled.select(
        "photo_id",
        "listing_id",
        "price",
        F.lit(CANVAS).alias("height"),
        F.lit(CANVAS).alias("width"),
        F.lit(CHANNELS).alias("channels"),
        F.col("__scaled").alias("pixels"),
    )
    return prepared, rejected


def listing_photos_prepare(
    spark: SparkSession, folder: str, table: str = "listing_photo_tensors", rejects: str = "listing_photo_rejects"
) -> DataFrame:
    """Prepare, store and reload photo tensors; rejected photos are stored with their reason."""
    prepared, rejected = prepare_photos(read_table(spark, folder, "listing_photos"), listings(spark, folder))
    replace_table(rejected, rejects)
    return replace_table(prepared, table)


def channel_means(prepared: DataFrame) -> DataFrame:
    """Mean of each colour channel over all positions of every prepared photo."""
    n = CANVAS * CANVAS
    means = [
        (F.aggregate(F.filter(F.col("pixels"), lambda v, i: i % CHANNELS == c), F.lit(0.0), lambda a, v: a + v.cast("double")) / n).alias(
            f"mean_c{c}"
        )
        for c in range(CHANNELS)
    ]
    return prepared.select("photo_id", *means)


def listing_photo_channel_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each colour channel of every prepared photo."""
    prepared, _ = prepare_photos(read_table(spark, folder, "listing_photos"), listings(spark, folder))
    return channel_means(prepared)


def fit_photo_model(spark: SparkSession, folder: str):
    """Regression head on photo features; the epoch count is chosen by validation loss."""
    prepared, _ = prepare_photos(read_table(spark, folder, "listing_photos"), listings(spark, folder))
    rows = split_listings(prepared)
    stats = rows.where(F.col("split") == "train").agg(F.avg("price").alias("m"), F.stddev_samp("price").alias("s")).collect()[0]
    mean_p, sd_p = float(stats["m"]), float(stats["s"] or 1.0)
    rows = rows.select(
        "photo_id", "listing_id", "split", "price",
        F.transform("pixels", lambda v: v.cast("double")).alias("x"),
        ((F.col("price") - F.lit(mean_p)) / F.lit(sd_p)).alias("y"),
    )
    rows = spread_rows(rows, "photo_id").persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    width = CANVAS * CANVAS * CHANNELS
    settings = [init_setting(NetSetting([width, *PHOTO_HIDDEN, 1], PHOTO_RATE, PHOTO_BATCH, 0.0, PHOTO_DROPOUT), SEED)]
    best = (math.inf, 0, settings[0])
    for epoch in range(1, PHOTO_MAX_EPOCHS + 1):
        settings = train_epoch(train, "x", "y", settings, epoch, SEED)
        errors = squared_errors(rows.where(F.col("split") == "valid"), "x", "y", "split", settings, scale=sd_p)
        if (0, "valid") in errors:
            loss = errors[(0, "valid")][0] / errors[(0, "valid")][1]
            if loss < best[0]:
                best = (loss, epoch, settings[0])
    return best[2], rows, mean_p, sd_p


def listing_photo_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted price of every test photo from its pixels."""
    model, rows, mean_p, sd_p = fit_photo_model(spark, folder)
    test = rows.where(F.col("split") == "test").select("photo_id", "listing_id", "price", "x")
    scored = predict(test, "x", model, "predicted", scale=sd_p, shift=mean_p).select(
        "photo_id", "listing_id", "price", "predicted"
    )
    out = replace_table(scored, "listing_photo_predictions")
    rows.unpersist()
    return out


def listing_price_late_fusion(spark: SparkSession, folder: str) -> DataFrame:
    """Blend tabular and photo predictions with least squares fitted on validation listings."""
    # neither model keeps all tasks busy for long, so they train side by side
    price_fit, photo_fit = side_by_side(spark, lambda fit: fit(spark, folder), [fit_price_network, fit_photo_model])
    _, _, network, tab_rows, tab_mean, tab_sd = price_fit
    photo_model, photo_rows, ph_mean, ph_sd = photo_fit
    tab = predict(tab_rows.where(F.col("split").isin("valid", "test")), "x", network, "p", scale=tab_sd, shift=tab_mean)
    tab = tab.groupBy("listing_id", "split").agg(F.avg("p").alias("pred_tabular"))
    img = predict(photo_rows.where(F.col("split").isin("valid", "test")), "x", photo_model, "p", scale=ph_sd, shift=ph_mean)
    img = img.groupBy("listing_id").agg(F.avg("p").alias("pred_image"))
    prices = listing_prices(listings(spark, folder))
    both = tab.join(img, "listing_id").join(prices, "listing_id")
    both = replace_table(both, "listing_price_fusion_inputs")
    tab_rows.unpersist()
    photo_rows.unpersist()
    blend = fit_ols(both.where(F.col("split") == "valid"), "price", ["pred_tabular", "pred_image"])
    test = both.where(F.col("split") == "test")
    return test.select("listing_id", "price", "pred_tabular", "pred_image", blend.predict().alias("pred_fused"))
