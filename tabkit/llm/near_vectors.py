"""Near-duplicate embeddings by int8 tile products with error bounds and full-precision confirmation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.links import components
from tabkit.llm.store import Scratch
from tabkit.operators.rows import global_row_number
from tabkit.sources.tables import read_table

ROW_BLOCK = 512


def _unit_vectors(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision (shorter ones padded) and their lengths; length 0 marks unusable ones."""
    lists = [np.empty(0) if v is None else np.asarray(v, dtype=np.float64) for v in values]
    lengths = np.array([len(v) for v in lists])
    matrix = np.zeros((len(lists), max(1, lengths.max(initial=0))))
    for row, v in zip(matrix, lists):
        row[: len(v)] = v
    peak = np.abs(matrix).max(axis=1)
    usable = np.isfinite(peak) & (peak > 0)
    matrix[~usable] = 0
    matrix[usable] /= peak[usable, None]
    matrix[usable] /= np.linalg.norm(matrix[usable], axis=1)[:, None]
    return matrix, np.where(usable, lengths, 0)


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, their scale, and the norm of what each vector loses by them."""
    scale = np.abs(unit).max(axis=1) / 127
    scale[scale == 0] = 1
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of every linked pair; a group's label is its smallest member."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(jumped := labels[labels], labels):
            labels[:] = jumped


def tile_links(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two tiles in ``tile``, or within its only one: per vector their count and its local group.

    An int8 product differs from the cosine by at most e(1 + f) + f, where e
    and f are the two quantisation errors.  Pairs that reach the threshold
    with that allowance are computed again in double precision.
    """
    tile = tile.sort_values("position", ignore_index=True)
    unit, lengths = _unit_vectors(tile["embedding"])
    codes, scale, error = _quantised(unit)
    exact = np.float32 if unit.shape[1] * 127 * 127 < 2**24 else np.float64  # whole numbers without rounding
    codes = codes.astype(exact)
    first = int((tile["tile"] == tile["low"]).sum())
    within = bool((tile["low"] == tile["high"]).iloc[0])
    start = 0 if within else first
    counts, labels = np.zeros(len(tile), dtype=np.int64), np.arange(len(tile))
    for top in range(0, first, ROW_BLOCK):
        rows = slice(top, min(top + ROW_BLOCK, first))
        begin = top if within else start
        near = (codes[rows] @ codes[begin:].T) * (scale[rows, None] * scale[None, begin:]).astype(np.float32)
        allowed = error[rows, None] * (1 + error[None, begin:]) + error[None, begin:] + 1e-5
        a, b = np.nonzero(near >= threshold - allowed)
        a, b = a + top, b + begin
        keep = (lengths[a] == lengths[b]) & (lengths[a] > 0) & (a < b)
        a, b = a[keep], b[keep]
        for i in range(0, len(a), 1 << 16):
            p, q = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
            linked = np.einsum("ij,ij->i", unit[p], unit[q]) >= threshold
            p, q = p[linked], q[linked]
            counts += np.bincount(p, minlength=len(tile)) + np.bincount(q, minlength=len(tile))
            _join_labels(labels, p, q)
    found = counts > 0
    position = tile["position"].to_numpy()
    return pd.DataFrame({"position": position[found], "links": counts[found], "peer": position[labels[found]]})


def near_vector_groups(vectors: DataFrame, threshold: float = 0.9, tile_rows: int = 2048) -> DataFrame:
    """One row per vector of ``vectors`` (``vec_id``, ``embedding``): its links and its group.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of at least
    ``threshold``), ``component_id`` (the smallest vec_id reachable over links,
    itself included, missing ones left out) and ``kept`` (it is that vector).

    Vectors are numbered and cut into tiles; every two tiles meet once, in a
    task that holds just those two.  A task returns counts and at most one link
    per vector, however many links it finds.

    Missing, zero and non-finite vectors, and those with a missing component,
    have no links; vectors of different lengths aren't compared.  Rows that
    repeat a vec_id are vectors of their own.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    numbered = scratch.keep(global_row_number(vectors.select("vec_id", "embedding"), ["vec_id"], "position"), "numbered")
    tiles = -(-numbered.count() // tile_rows)
    tile = F.expr(f"cast((position - 1) div {tile_rows} as int)")
    dealt = (
        numbered.select("position", "embedding", tile.alias("tile"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(tiles - 1, 0)))))
        .select("position", "embedding", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )
    found = scratch.keep(
        dealt.groupBy("low", "high").applyInPandas(
            lambda group: tile_links(group, threshold), "position long, links long, peer long"
        ),
        "found",
    )
    labels = components(found.where("position <> peer").select(F.col("position").alias("a"), F.col("peer").alias("b")), scratch)
    counts = found.groupBy("position").agg(F.sum("links").alias("n_links"))
    # a missing vec_id has the first position, so the label's own can't name the group
    members = labels.join(numbered.select(F.col("position").alias("node"), "vec_id"), "node")
    names = members.groupBy("label").agg(F.min("vec_id").alias("group_id"))
    groups = labels.join(names, "label").select(F.col("node").alias("position"), "group_id")
    return (
        numbered.select("position", "vec_id")
        .join(counts, "position", "left")
        .join(groups, "position", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("group_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all embeddings."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))
