"""Nearest neighbours by a k-d partition: exact on made-up points, with work near-linear in their number."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabkit.operators import nearest


def points(spark, values):
    rows = [(i, *map(float, v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id bigint, " + ", ".join(f"x{i} double" for i in range(len(values[0]))))


def brute_force(values, k):
    distance = np.sqrt(((values[:, None, :] - values[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(distance, np.inf)
    order = np.lexsort((np.broadcast_to(np.arange(len(values)), distance.shape), distance.round(9)))
    return order[:, : min(k, len(values) - 1)]


@pytest.mark.parametrize("kind", ["uniform", "grid", "skewed"])
def test_equals_brute_force(spark, kind):
    rng = np.random.default_rng(4)
    values = {
        "uniform": rng.random((500, 3)),
        "grid": rng.integers(0, 6, (500, 4)).astype(float),  # many ties and equal rows
        "skewed": np.exp(rng.normal(0, 3, (400, 2))) * [1, -1],
    }[kind]
    cols = [f"x{i}" for i in range(values.shape[1])]
    got = nearest.nearest_neighbours(points(spark, values), "id", cols, k=4, cell_size=16).toPandas().sort_values(["id", "rank"])
    assert got.neighbour_id.to_numpy().reshape(len(values), -1).tolist() == brute_force(values, 4).tolist()


def test_few_rows(spark):
    one = points(spark, np.zeros((1, 2)))
    assert nearest.nearest_neighbours(one, "id", ["x0", "x1"]).count() == 0
    assert nearest.nearest_neighbours(one.limit(0), "id", ["x0", "x1"]).count() == 0


def test_compared_pairs_grow_near_linearly(spark):
    rng = np.random.default_rng(9)
    pairs = []
    for n in (1000, 8000):
        frame = points(spark, rng.random((n, 2))).select(F.col("id").alias("gid"), F.array("x0", "x1").alias("v"))
        vectors, levels = nearest.partition_space(frame, 2, 32)
        # about the distance of the fifth neighbour
        asked = vectors.withColumn("reach", F.lit((5 / (3.14 * n)) ** 0.5))
        sizes = levels[-1].select("cell", "size")
        assert sizes.agg(F.max("size")).first()[0] <= 32
        touched = nearest.cells_in_reach(asked, levels).select("cell").union(vectors.select("cell"))
        pairs.append(touched.join(sizes, "cell").agg(F.sum("size")).first()[0])
    assert pairs[1] < 8 * 1.5 * pairs[0]


def test_pairs_within_a_cell_are_not_sorted_in_bulk(spark):
    vectors = spark.range(50).selectExpr("1L AS cell", "id AS gid", "array(cast(id AS double)) AS v", "array(id) AS first_ids")
    best = nearest._best(vectors, vectors, 2)
    assert "Window" not in best._jdf.queryExecution().executedPlan().toString()
    assert {r.gid for r in best.where("q = 7").collect()} == {6, 8}
    assert best.count() == 100
