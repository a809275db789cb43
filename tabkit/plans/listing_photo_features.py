"""Photo features from a frozen bank of image filters.

Each colour channel of a prepared photo passes through filters that answer to
level, upright and slanted edges and to spots, at full and at half size.  The
answers are cut at zero and averaged over the photo.  The filters are fixed, so
a photo's features depend on its own pixels alone and can be computed once,
stored and shared by price models and searches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.plans.listing_neural import CANVAS, CHANNELS, resize_bilinear
from tabkit.sources.tables import read_table, replace_table

# Filters of 3 x 3 pixels: level, upright and two slanted edges, and spots.
FILTERS = np.array(
    [
        [[1, 2, 1], [0, 0, 0], [-1, -2, -1]],
        [[1, 0, -1], [2, 0, -2], [1, 0, -1]],
        [[2, 1, 0], [1, 0, -1], [0, -1, -2]],
        [[0, 1, 2], [-1, 0, 1], [-2, -1, 0]],
        [[-1, -1, -1], [-1, 8, -1], [-1, -1, -1]],
    ]
) / 8.0
SCALES = 2


def filter_responses(images: np.ndarray) -> np.ndarray:
    """Mean colour and mean positive and negative answer of every filter, for images of (n, height, width, channels).

    Pixels beyond the border repeat the border.  Sums run in a fixed order, so equal images give equal numbers.
    """

    def mean(values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.moveaxis(values, 3, 1)).reshape(len(values), values.shape[3], -1).mean(axis=2)

    parts = [mean(images)]
    for scale in range(SCALES):
        if scale:
            images = (images[:, ::2, ::2] + images[:, 1::2, ::2] + images[:, ::2, 1::2] + images[:, 1::2, 1::2]) / 4
        height, width = images.shape[1:3]
        framed = np.pad(images, ((0, 0), (1, 1), (1, 1), (0, 0)), mode="edge")
        for f in FILTERS:
            answer = sum(f[i, j] * framed[:, i : i + height, j : j + width] for i in range(3) for j in range(3))
            parts += [mean(np.maximum(answer, 0)), mean(np.maximum(-answer, 0))]
    return np.concatenate(parts, axis=1)


def photo_features(photos: DataFrame) -> DataFrame:
    """``features`` of every photo with three channels and as many pixels as its size says; the others are left out."""
    usable = photos.where((F.col("channels") == CHANNELS) & (F.size("pixels") == F.col("height") * F.col("width") * CHANNELS) & (F.size("pixels") > 0))
    # single precision, as prepared photos are stored
    pixels = F.transform(resize_bilinear(F.col("pixels"), F.col("height"), F.col("width")), lambda v: (v / 255.0).cast("float"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                images = np.vstack(b["pixels"]).astype(float).reshape(-1, CANVAS, CANVAS, CHANNELS)
                yield b[["photo_id", "listing_id"]].assign(features=list(filter_responses(images).astype(np.float32)))

    # photos compress well, so a file that one task reads can hold far more than one task should filter
    prepared = usable.repartition("photo_id").select("photo_id", "listing_id", pixels.alias("pixels"))
    return prepared.mapInPandas(run, "photo_id bigint, listing_id bigint, features array<float>")


def listing_photo_features(spark: SparkSession, folder: str, table: str = "listing_photo_features") -> DataFrame:
    """Compute, store and reload the features of every usable photo, priced or not."""
    return replace_table(photo_features(read_table(spark, folder, "listing_photos")), table)
