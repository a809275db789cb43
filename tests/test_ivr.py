"""Call warehouse jobs against DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabkit.plans import ivr
from tests.oracle import assert_frames_match, duckdb_result

EXACT = [
    ("ivr_calls_latest", ivr.ivr_calls_latest, ivr.CALLS_LATEST_SQL, ["ivr_id"]),
    ("ivr_detail", ivr.ivr_detail, ivr.DETAIL_SQL, None),
    ("ivr_summary", ivr.ivr_summary, ivr.SUMMARY_SQL, ["ivr_id"]),
    ("ivr_recontact_by_step", ivr.ivr_recontact_by_step, ivr.RECONTACT_BY_STEP_SQL, ["ivr_id"]),
    ("ivr_daily_routing_counts", ivr.ivr_daily_routing_counts, ivr.DAILY_ROUTING_COUNTS_SQL, None),
    ("ivr_clean_integer_fields", ivr.ivr_clean_integer_fields, ivr.CLEAN_INTEGER_FIELDS_SQL, ["ivr_id"]),
    ("ivr_key_violations", ivr.ivr_key_violations, ivr.KEY_VIOLATIONS_SQL, None),
    ("ivr_orphans", ivr.ivr_orphans, ivr.ORPHANS_SQL, None),
    ("ivr_call_numbering", ivr.ivr_call_numbering, ivr.CALL_NUMBERING_SQL, ["ivr_id"]),
    ("ivr_top_callers", ivr.ivr_top_callers, ivr.TOP_CALLERS_SQL, ["rank"]),
    ("ivr_recontact_report", ivr.ivr_recontact_report, ivr.RECONTACT_REPORT_SQL, None),
    ("ivr_repeat_callers_daily", ivr.ivr_repeat_callers_daily, ivr.REPEAT_CALLERS_DAILY_SQL, ["start_date_id", "phone_number"]),
    ("ivr_module_stats", ivr.ivr_module_stats, ivr.MODULE_STATS_SQL, ["module_name"]),
    ("ivr_call_reconciliation", ivr.ivr_call_reconciliation, ivr.CALL_RECONCILIATION_SQL, ["ivr_id", "check_name"]),
    ("ivr_hourly_peak", ivr.ivr_hourly_peak, ivr.HOURLY_PEAK_SQL, ["hour"]),
    ("ivr_module_flow", ivr.ivr_module_flow, ivr.MODULE_FLOW_SQL, ["from_module", "to_module"]),
    ("ivr_step_error_rates", ivr.ivr_step_error_rates, ivr.STEP_ERROR_RATES_SQL, ["step_name"]),
]


def test_call_detail_shuffles_each_table_once(spark):
    # made-up calls with one module and one step each
    calls = spark.range(20).selectExpr("cast(id AS string) AS ivr_id", *(f"cast(NULL AS string) AS {c}" for c in ivr.CALL_COLUMNS[1:4]),
        "timestamp'2023-01-01' AS start_date", "timestamp'2023-01-02' AS end_date", *(f"cast(NULL AS string) AS {c}" for c in ivr.CALL_COLUMNS[6:]))
    modules = calls.selectExpr("ivr_id", "1L AS module_sequece", "'m' AS module_name", "2L AS module_duration", "'r' AS module_result")
    steps = calls.selectExpr("ivr_id", "1L AS module_sequece", "1L AS step_sequence", *(f"'s' AS {c}" for c in ivr.STEP_TEXT_COLUMNS))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        detail = ivr.call_detail(calls, modules, steps)
        plan = detail._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 3
    assert detail.count() == 20


def test_hourly_peak_edges(spark):
    """Made-up calls: one ends as the next starts, one spans hours, one has no length, two can't be placed."""
    rows = [("10:10", "10:20"), ("10:20", "10:30"), ("10:50", "13:00"), ("12:30", "12:30"), ("13:00", "13:05"), ("14:00", None), ("14:10", "14:00")]
    df = spark.createDataFrame([(f"2024-01-01 {a}:00", b and f"2024-01-01 {b}:00") for a, b in rows], "s string, e string")
    calls = df.selectExpr("timestamp(s) AS start_date", "timestamp(e) AS end_date")
    peaks = ivr.hourly_peak(calls).orderBy("hour").select(F.hour("hour"), "calls_started", "peak")
    got = [tuple(r) for r in peaks.collect()]
    assert got == [(10, 3, 1), (12, 1, 1), (13, 1, 1)]


@pytest.mark.parametrize("name,job,sql,key", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duckdb_result(folder, sql), key=key)


def test_daily_callers_within_error(spark, sf001):
    got = ivr.ivr_daily_callers_approx(spark, sf001).toPandas().set_index("start_date_id")
    exp = duckdb_result(sf001, ivr.DAILY_CALLERS_SQL).set_index("start_date_id")
    assert set(got.index) == set(exp.index)
    for day, row in exp.iterrows():
        g = got.loc[day]
        assert g["calls"] == row["calls"]
        if row["approx_callers"] <= 100:
            assert g["approx_callers"] == row["approx_callers"]
        else:
            assert abs(g["approx_callers"] - row["approx_callers"]) <= 0.05 * row["approx_callers"]


def test_duration_quantiles_rank_error(spark, sf001):
    got = ivr.ivr_duration_quantiles_approx(spark, sf001).toPandas()
    durations = duckdb_result(
        sf001,
        f"WITH c AS ({ivr.CALLS_LATEST_SQL}) SELECT {ivr.ROUTING_CASE_SQL} AS g, "
        "date_sub('second', start_date, end_date) AS d FROM c WHERE end_date IS NOT NULL",
    )
    for _, row in got.iterrows():
        values = sorted(durations.loc[durations.g == row["vdn_aggregation"], "d"].tolist())
        n = len(values)
        assert row["n"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, col
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_clean_integer_registered_for_sql(spark, sf001):
    ivr.ivr_clean_integer_fields(spark, sf001)
    got = spark.sql("SELECT clean_integer(CAST(NULL AS BIGINT)) AS a, clean_integer(0) AS b, clean_integer(-5) AS c")
    assert got.collect()[0].asDict() == {"a": -999999, "b": 0, "c": -5}


def test_numbering_has_no_gaps_for_any_partitioning(spark, sf001):
    from tabkit.operators.rows import global_row_number

    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    for parts in (1, 3, 16):
        got = global_row_number(df, ["k", "id"], partitions=parts).orderBy("k").select("row_number").toPandas()
        assert got["row_number"].tolist() == list(range(1, 1001))


def test_numbering_of_rows_with_generated_ids_is_a_permutation(spark):
    from tabkit.operators.rows import global_row_number

    # ids generated per row used to let two range samplings disagree; the numbering must still be 1..N once each
    df = spark.range(0, 5000, numPartitions=7).withColumn("pos", F.monotonically_increasing_id())
    got = global_row_number(df, ["pos"], partitions=5).select("row_number").toPandas()["row_number"]
    assert sorted(got.tolist()) == list(range(1, 5001))


def test_step_rows_are_dealt_by_call_before_copies_merge(spark, tmp_path):
    rows = [("1", "a", None), ("1", "a", None), ("2", "a", "late"), ("2", "b", None)]
    spark.createDataFrame(rows, "ivr_id string, step_name string, step_description_error string").write.parquet(f"{tmp_path}/ivr_steps.parquet")
    got = ivr.ivr_step_error_rates(spark, str(tmp_path))
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, got.collect())) == [("a", 2, 1, 0.5), ("b", 1, 0, 0.0)]
