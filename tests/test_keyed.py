"""Keyed tables: merges equal a plain dictionary and leave the files of other pieces alone."""

from __future__ import annotations

import numpy as np

from tabkit.sources.keyed import PIECE, create_keyed, merge_keyed

SCHEMA = "a string, b int, value double"


def rows_of(df):
    return {(r.a, r.b): r.value for r in df.collect()}


def test_a_small_merge_leaves_other_files(spark):
    df = spark.createDataFrame([(f"k{i}", i % 3 or None, float(i)) for i in range(400)], SCHEMA)
    before = rows_of(create_keyed(df, "keyed_small", ["a", "b"], rows_per_piece=40))
    files = set(spark.table("keyed_small").inputFiles())
    assert len({f.split(f"{PIECE}=")[1].split("/")[0] for f in files}) == 10
    # a key with a gap is known, too
    got = merge_keyed(spark.createDataFrame([("k3", None, -1.0)], SCHEMA), "keyed_small", ["a", "b"], 40)
    assert rows_of(got) == before | {("k3", None): -1.0} and got.count() == 400
    after = set(spark.table("keyed_small").inputFiles())
    assert len({f.split(f"{PIECE}=")[1].split("/")[0] for f in files ^ after}) == 1
    merge_keyed(df.limit(0), "keyed_small", ["a", "b"], 40)
    assert set(spark.table("keyed_small").inputFiles()) == after


def test_merges_equal_a_dictionary_while_the_table_grows(spark):
    rng = np.random.default_rng(8)
    expected = {}
    create_keyed(spark.createDataFrame([], SCHEMA), "keyed_grown", ["a", "b"], rows_per_piece=20)
    for size in (5, 60, 200):
        batch = {(f"k{rng.integers(0, 150)}", int(rng.integers(0, 2)) or None): float(rng.random()) for _ in range(size)}
        expected |= batch
        updates = spark.createDataFrame([(*k, v) for k, v in batch.items()], SCHEMA)
        # columns in another order and of a narrower type
        updates = updates.selectExpr("value", "smallint(b) AS b", "a")
        for _ in range(2):
            got = merge_keyed(updates, "keyed_grown", ["a", "b"], rows_per_piece=20)
            assert rows_of(got) == expected and got.count() == len(expected)
    assert spark.table("keyed_grown").select(PIECE).distinct().count() > 1
