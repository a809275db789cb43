"""Exact nearest neighbours of all rows by a k-d partition of their space.

Space is cut at medians, again and again, until each cell holds few vectors.
A vector first meets those of its own cell; its k-th best distance there is
the radius within which all its neighbours lie.  Going down the tree of cuts
finds the other cells that this ball touches, and only their vectors are
compared.  Work so grows with the vectors times the cells around each, not
with the square of the vectors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.operators.frames import euclidean
from tabkit.session import ensure_checkpoint_dir

CELL_SIZE = 512
MAX_CUTS = 60  # cells are numbered like a heap, in 64 bits
SLACK = 1 + 1e-9  # distances to boxes and to vectors round apart


def _cells(vectors: DataFrame, dim: int) -> DataFrame:
    """Size, bounding box and next cut of each cell: the median of its widest side, or the middle if nothing lies below that."""
    at = [F.col("v")[i] for i in range(dim)]
    sides = vectors.groupBy("cell").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*map(F.min, at)).alias("low"),
        F.array(*map(F.max, at)).alias("high"),
        F.array(*(F.percentile_approx(x, 0.5, 1000) for x in at)).alias("median"),
    )
    width = F.zip_with("high", "low", lambda h, l: h - l)
    low, high, median = (F.get(c, F.col("side")) for c in ("low", "high", "median"))
    return sides.withColumn("side", (F.array_position(width, F.array_max(width)) - 1).cast("int")).select(
        "cell", "size", "low", "high", "side", F.when(median > low, median).otherwise((low + high) / 2).alias("cut")
    )


def partition_space(vectors: DataFrame, dim: int, cell_size: int = CELL_SIZE) -> tuple[DataFrame, list[DataFrame]]:
    """``vectors`` (distinct ``v``, arrays of ``dim`` numbers) with their ``cell``, and the cells after each round of cuts.

    Each table of cells holds ``cell``, ``parent`` (itself where it wasn't
    cut), ``size`` and its bounding box, ``low`` to ``high``.
    """
    placed = vectors.withColumn("cell", F.lit(1).cast("long")).checkpoint()
    cells = _cells(placed, dim).withColumn("parent", F.col("cell")).checkpoint()
    levels = [cells]
    for _ in range(MAX_CUTS):
        full = cells.where(F.col("size") > cell_size).select("cell", "side", "cut")
        if full.isEmpty():
            break
        above = F.when(F.get("v", F.col("side")) < F.col("cut"), 0).otherwise(1)
        placed = (
            placed.join(full, "cell", "left")
            .withColumn("cell", F.when(F.col("side").isNull(), F.col("cell")).otherwise(2 * F.col("cell") + above))
            .drop("side", "cut")
            .checkpoint()
        )
        was_cut = full.select(F.col("cell").alias("parent"), F.lit(True).alias("was_cut"))
        cells = (
            _cells(placed, dim)
            .withColumn("parent", F.shiftright("cell", 1))
            .join(was_cut, "parent", "left")
            .withColumn("parent", F.when(F.col("was_cut"), F.col("parent")).otherwise(F.col("cell")))
            .drop("was_cut")
            .checkpoint()
        )
        levels.append(cells)
    return placed, levels


def _box_distance(v: str, low: str, high: str, farthest: bool = False) -> Column:
    """Distance from a vector to the nearest (or farthest) point of a box."""
    below, above = F.zip_with(low, v, lambda l, x: l - x), F.zip_with(v, high, lambda x, h: x - h)
    if farthest:
        gaps = F.zip_with(below, above, lambda b, a: F.greatest(F.abs(b), F.abs(a)))
    else:
        gaps = F.zip_with(below, above, lambda b, a: F.greatest(b, a, F.lit(0.0)))
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g))


def cells_in_reach(vectors: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``gid``, ``v`` and ``cell`` for each cell but its own that touches the ball of ``reach`` around a vector."""
    front = vectors.select("gid", "v", "reach", F.col("cell").alias("own"), F.lit(1).cast("long").alias("at"))
    for cells in levels[1:]:
        boxes = cells.select(F.col("parent").alias("at"), "cell", "low", "high")
        touched = front.join(boxes, "at").where(_box_distance("v", "low", "high") <= F.col("reach") * SLACK)
        front = touched.select("gid", "v", "reach", "own", F.col("cell").alias("at"))
    return front.where(F.col("at") != F.col("own")).select("gid", "v", F.col("at").alias("cell"))


def _best(probes: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each probe in its cell: ``q``, ``gid``, ``d`` and ``first_ids``.

    A probe meets the vectors of a cell as one array and is left with ``k`` of them, so pairs are never sorted in bulk.
    """
    cells = vectors.groupBy("cell").agg(F.collect_list(F.struct("gid", "v", "first_ids")).alias("others"))
    others = F.filter("others", lambda o: o["gid"] != F.col("gid"))
    met = F.transform(others, lambda o: F.struct(euclidean(F.col("v"), o["v"]).alias("d"), o["gid"].alias("gid"), o["first_ids"].alias("first_ids")))
    best = F.explode(F.slice(F.sort_array(met), 1, k)).alias("o")
    return probes.join(cells, "cell").select(F.col("gid").alias("q"), best).select("q", "o.gid", "o.d", "o.first_ids")


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("q").orderBy("d", "gid")
    return found.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).drop("r")


def nearest_neighbours(points: DataFrame, key: str, cols: list[str], k: int = 5, cell_size: int = CELL_SIZE) -> DataFrame:
    """Exact ``k`` nearest other rows of every row by Euclidean distance (ties to the smaller key).

    ``points`` holds a unique ``key`` and numeric ``cols`` without gaps.
    Output: key, rank 1..k, neighbour key and distance.  Equal vectors are
    searched once; they are each other's neighbours at distance 0.
    """
    ensure_checkpoint_dir(points.sparkSession)
    # a sum with 0 turns -0.0 into 0.0, so that equal vectors group together
    vec = F.array(*[F.col(c).cast("double") + 0.0 for c in cols])
    pts = points.select(F.col(key).alias("id"), vec.alias("v"))

    # only the k + 1 smallest ids of a vector are ever needed; the rank filter keeps
    # at most that many per vector and task before the shuffle, however common the vector
    by_vector = Window.partitionBy("v").orderBy("id")
    firsts = pts.withColumn("__r", F.row_number().over(by_vector)).where(F.col("__r") <= k + 1)
    groups = firsts.groupBy("v").agg(F.min("id").alias("gid"), F.array_sort(F.collect_list("id")).alias("first_ids"))
    members = pts.join(groups.select("v", "gid"), "v").select("id", "gid")

    cell_size = max(cell_size, k + 1)
    vectors, levels = partition_space(groups, len(cols), cell_size)
    near = _best(vectors, vectors, k).checkpoint()
    if len(levels) > 1:
        kth = near.groupBy("q").agg(F.count(F.lit(1)).alias("found"), F.max("d").alias("kth"))
        # a small cell may lack k others, but the one that it was cut from had more
        cut = reduce(DataFrame.unionByName, levels[:-1]).where(F.col("size") > cell_size).select(F.col("cell").alias("outer"), "low", "high")
        reach = F.when(F.col("found") >= k, F.col("kth")).otherwise(_box_distance("v", "low", "high", farthest=True))
        asked = (
            vectors.join(cut, F.shiftright("cell", 1) == F.col("outer"))
            .join(kth, F.col("gid") == F.col("q"), "left")
            .select("gid", "v", "cell", reach.alias("reach"))
        )
        near = _first(near.union(_best(cells_in_reach(asked, levels), vectors, k)), k).checkpoint()

    # neighbour ids: other members of one's own vector (distance 0), then members of the nearest vectors
    own = members.join(groups.select("gid", "first_ids"), "gid").select(
        "id", F.explode("first_ids").alias("nid")
    ).where(F.col("id") != F.col("nid")).withColumn("d", F.lit(0.0))
    others = members.join(near.select(F.col("q").alias("gid"), "d", "first_ids"), "gid").select("id", F.explode("first_ids").alias("nid"), "d")
    w = Window.partitionBy("id").orderBy("d", "nid")
    ranked = own.unionByName(others).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("id").alias(key), F.col("rank").cast("int"), F.col("nid").alias("neighbour_id"), F.col("d").alias("distance")
    )
