"""Contact episodes: equal to one query over all calls, however they arrive, and only touched days are written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabkit.streaming.episodes import EPISODES_SQL, contact_episodes
from tests.oracle import assert_frames_match, duckdb_result


@pytest.mark.parametrize("which", ["odd", "sf0001"])
def test_equal_to_one_query_after_a_stop(spark, request, tmp_path, which):
    """Calls are dealt to three files by hash, so that versions and neighbours of a call come late."""
    folder = request.getfixturevalue(which)
    calls = spark.read.parquet(f"{folder}/ivr_calls.parquet")
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for p in range(3):
        calls.where(F.pmod(F.xxhash64(*calls.columns), F.lit(3)) == p).coalesce(1).write.mode("append").parquet(source)
    contact_episodes(spark, source, state, stop_after=1)
    assert_frames_match(contact_episodes(spark, source, state), duckdb_result(folder, EPISODES_SQL), key=["first_ivr_id"])


def test_late_call_joins_and_newer_version_splits(spark, tmp_path):
    """Made-up calls of one phone."""
    source, state = str(tmp_path / "in"), str(tmp_path / "state")

    def arrive(*rows):
        df = spark.createDataFrame([(i, "600", "ATC", s, e, 1) for i, s, e in rows], "ivr_id string, phone_number string, vdn_label string, s string, e string, total_duration int")
        df = df.selectExpr("ivr_id", "phone_number", "vdn_label", "timestamp(s) AS start_date", "timestamp(e) AS end_date", "total_duration")
        df.coalesce(1).write.mode("append").parquet(source)
        return [(r.first_ivr_id, r.calls) for r in contact_episodes(spark, source, state).orderBy("start_date").collect()]

    assert arrive(("a", "2024-01-01 10:00:00", "2024-01-01 10:05:00"), ("c", "2024-01-03 09:00:00", "2024-01-03 09:10:00")) == [("a", 1), ("c", 1)]
    untouched = {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "state" / "calls").glob("day=20240101/*"))}
    assert arrive(("b", "2024-01-02 10:00:00", "2024-01-02 10:01:00")) == [("a", 3)]
    assert untouched and untouched == {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "state" / "calls").glob("day=20240101/*"))}
    # the call in the middle turns out to have been made a week later
    assert arrive(("b", "2024-01-09 10:00:00", "2024-01-09 10:01:00")) == [("a", 1), ("c", 1), ("b", 1)]
    # an open end is followed by a new episode
    assert arrive(("d", "2024-01-09 11:00:00", None), ("e", "2024-01-09 11:30:00", None)) == [("a", 1), ("c", 1), ("b", 2), ("e", 1)]
