"""Readers and writers: byte-order marks, quoted newlines, malformed JSON lines, keyed merges."""

from __future__ import annotations

import gzip
import json
import os

from pyspark.sql import functions as F

from tabkit.plans import fleet
from tabkit.sources.tables import read_csv, read_jsonl, replace_table, write_delimited_with_bom
from tabkit.plans.reviews import RAW_REVIEW_SCHEMA, load_review_files


def test_bom_semicolon_round_trip(spark, tmp_path):
    # made-up rows: one name holds the separator, a quote and a newline
    rows = [("Alpha; \"North\"\nRegion", "X", 1.5), ("Beta", None, None), ("Gamma", "Z", 2.0)]
    df = spark.createDataFrame(rows, "name string, region string, score double")
    path = str(tmp_path / "out")
    write_delimited_with_bom(df, path, sep=";")
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert raw.startswith("﻿".encode())
    back = read_csv(spark, path, schema="name string, region string, score double", sep=";", multi_line=True)
    assert back.columns == ["name", "region", "score"]
    assert sorted(back.collect(), key=lambda r: r.name) == sorted(df.collect(), key=lambda r: r.name)


def test_jsonl_quarantine(spark, tmp_path):
    # made-up review lines, one of them broken on purpose
    good = {"reviewerID": "r1", "asin": "a1", "reviewerName": "n", "overall": 5.0, "summary": "s", "reviewText": "t",
            "unixReviewTime": 1}
    no_text = dict(good, reviewText=None)
    path = tmp_path / "chunk.json.gz"
    with gzip.open(path, "wt") as fh:
        fh.write(json.dumps(good) + "\n" + "{broken\n" + json.dumps(no_text) + "\n")
    raw = read_jsonl(spark, str(path), RAW_REVIEW_SCHEMA).cache()
    assert raw.where(F.col("_corrupt_record").isNotNull()).count() == 1
    loaded = load_review_files(spark, str(tmp_path), table="loaded_reviews_test", quarantine="bad_reviews_test")
    assert loaded.count() == 1
    bad = spark.table("bad_reviews_test").collect()
    assert len(bad) == 1 and bad[0].file_name.endswith("chunk.json.gz")


def test_merge_is_idempotent(spark):
    # made-up services: two batches sharing one key with a NULL km reading
    schema = "matricula string, fecha_revision date, km_revision int, importe double, moneda string"
    first = spark.createDataFrame([("A", None, None, 10.0, "EUR"), ("B", None, 5, 3.0, None)], schema).withColumn(
        "fecha_revision", F.lit("2019-05-01").cast("date")
    )
    second = spark.createDataFrame([("A", None, None, 11.0, "EUR"), ("C", None, 1, 1.0, "USD")], schema).withColumn(
        "fecha_revision", F.lit("2019-05-01").cast("date")
    )
    fleet.load_services(first, "merge_test")
    once = {r.matricula: r.importe for r in fleet.merge_services(second, "merge_test").collect()}
    twice = {r.matricula: r.importe for r in fleet.merge_services(second, "merge_test").collect()}
    assert once == twice == {"A": 11.0, "B": 3.0, "C": 1.0}


def test_a_table_can_be_built_again_over_leftovers(spark):
    """A folder that an earlier session left behind, and a reader of the table's earlier build."""
    place = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") + "/built_again"
    os.makedirs(place)
    first = replace_table(spark.range(3), "built_again", "id", 2)
    again = replace_table(spark.range(5), "built_again")
    assert sorted(r.id for r in again.collect()) == [0, 1, 2, 3, 4]
    assert first.count() == 3
