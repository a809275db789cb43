"""Phone-menu (IVR) call warehouse.

Three raw exports arrive: calls, the modules each call went through and the
steps inside each module.  The jobs here keep the current version of each
call, flatten the hierarchy into a per-step detail table, summarise each call
into one row with routing class, customer identifiers, event flags and
24-hour re-contact flags, and report data-quality problems of the exports.

Scale notes: calls are keyed by ``ivr_id`` and every large step (dedup,
aggregation, join to calls) is arranged around that key, so the detail table
is written bucketed by it and the summary groups it without a shuffle.  The
one hot key in this data is the switchboard phone line; re-contact flags are
computed with :func:`tabkit.operators.neighbours.previous_and_next`, which
never sends one phone's calls to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.columns import clean_integer, elapsed, routing_class, utc_date_key
from tabkit.operators.frames import distinct_estimates
from tabkit.operators.neighbours import previous_and_next
from tabkit.operators.rows import global_row_number, keep_first, top_n, total_order
from tabkit.sources.tables import read_table, replace_table

CALL_COLUMNS = [
    "ivr_id",
    "phone_number",
    "ivr_result",
    "vdn_label",
    "start_date",
    "end_date",
    "total_duration",
    "customer_segment",
    "ivr_language",
    "steps_module",
    "module_aggregation",
]
STEP_TEXT_COLUMNS = [
    "step_name",
    "step_result",
    "step_description_error",
    "document_type",
    "document_identification",
    "customer_phone",
    "billing_account_id",
]
RECONTACT_HOURS = 24
MASSIVE_FAULT_MODULE = "AVERIA_MASIVA"
INFO_BY_PHONE_STEP = "CUSTOMERINFOBYPHONE.TX"
INFO_BY_DNI_STEP = "CUSTOMERINFOBYDNI.TX"


# ---------------------------------------------------------------- building blocks


def latest_calls(calls: DataFrame) -> DataFrame:
    """One current version per ``ivr_id``.

    Re-sent calls carry a later ``end_date`` / ``total_duration``: the latest
    end (NULL lowest) wins, then the largest duration (NULL lowest), then the
    smallest remaining columns in table order (NULL last), so exact copies
    collapse and file order never matters.
    """
    order = total_order(
        calls,
        [F.col("end_date").desc_nulls_last(), F.col("total_duration").desc_nulls_last()],
        skip=["ivr_id", "end_date", "total_duration"],
    )
    return keep_first(calls, ["ivr_id"], order)


def call_detail(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per distinct step joined to its module and its call's current version."""
    spark = calls.sparkSession
    current = latest_calls(calls)
    call_cols = [F.col(c).alias(f"calls_{c}") for c in CALL_COLUMNS]
    calls_p = current.select(
        *call_cols,
        utc_date_key("start_date", spark).alias("calls_start_date_id"),
        utc_date_key("end_date", spark).alias("calls_end_date_id"),
    )
    # hash both sides once on the call id; the dedup and both joins then reuse that layout
    mods = modules.repartition("ivr_id").distinct()
    stps = steps.repartition("ivr_id").distinct()
    joined = (
        stps.join(mods, ["ivr_id", "module_sequece"], "inner")
        .join(calls_p, F.col("ivr_id") == F.col("calls_ivr_id"), "inner")
    )
    return joined.select(
        "calls_ivr_id",
        "calls_phone_number",
        "calls_ivr_result",
        "calls_vdn_label",
        "calls_start_date",
        "calls_start_date_id",
        "calls_end_date",
        "calls_end_date_id",
        "calls_total_duration",
        "calls_customer_segment",
        "calls_ivr_language",
        "calls_steps_module",
        "calls_module_aggregation",
        "module_sequece",
        "module_name",
        "module_duration",
        "module_result",
        "step_sequence",
        *STEP_TEXT_COLUMNS,
    )


def _flag(cond) -> F.Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("int")


def summarise_calls(detail: DataFrame) -> DataFrame:
    """One row per call of a detail table: routing class, identifiers and event flags.

    A single aggregation keyed by the call id; the call's own attributes are
    constant within the key and taken with ``any_value``.
    """
    names = F.array_sort(F.collect_set("module_name"))
    per_call = detail.groupBy(F.col("calls_ivr_id").alias("ivr_id")).agg(
        F.any_value("calls_phone_number").alias("phone_number"),
        F.any_value("calls_ivr_result").alias("ivr_result"),
        F.any_value("calls_vdn_label").alias("vdn_label"),
        F.any_value("calls_start_date").alias("start_date"),
        F.any_value("calls_end_date").alias("end_date"),
        F.any_value("calls_customer_segment").alias("customer_segment"),
        F.any_value("calls_ivr_language").alias("ivr_language"),
        F.any_value("calls_steps_module").alias("steps_module"),
        names.alias("__names"),
        F.max("document_type").alias("document_type"),
        F.max("document_identification").alias("document_identification"),
        F.max("customer_phone").alias("customer_phone"),
        F.max("billing_account_id").alias("billing_account_id"),
        _flag(F.col("module_name") == MASSIVE_FAULT_MODULE).alias("masiva_lg"),
        _flag((F.col("step_name") == INFO_BY_PHONE_STEP) & F.col("step_description_error").isNull()).alias(
            "info_by_phone_lg"
        ),
        _flag((F.col("step_name") == INFO_BY_DNI_STEP) & F.col("step_description_error").isNull()).alias(
            "info_by_dni_lg"
        ),
    )
    return per_call.select(
        "ivr_id",
        "phone_number",
        "ivr_result",
        routing_class("vdn_label").alias("vdn_aggregation"),
        "start_date",
        "end_date",
        elapsed("start_date", "end_date", "SECOND").alias("total_duration"),
        "customer_segment",
        "ivr_language",
        "steps_module",
        F.when(F.size("__names") > 0, F.array_join("__names", ", ")).alias("module_aggregation"),
        "document_type",
        "document_identification",
        "customer_phone",
        "billing_account_id",
        "masiva_lg",
        "info_by_phone_lg",
        "info_by_dni_lg",
    )


def recontact_flags(
    df: DataFrame,
    phone: str = "phone_number",
    start: str = "start_date",
    end: str = "end_date",
    tie: list[str] | None = None,
    hours: int = RECONTACT_HOURS,
) -> DataFrame:
    """Add ``repeated_phone_24H`` and ``cause_recall_phone_24H``.

    Within each non-null phone ordered by ``start`` then ``tie``: repeated is
    1 when the truncated whole hours from the previous row's end to this
    start are at most ``hours`` (negative gaps included); cause-recall is 1
    when the hours from this end to the next start are at most ``hours``.  A
    missing neighbour, NULL phone or NULL time gives 0.
    """
    tie = tie or ["ivr_id"]
    with_n = previous_and_next(df, phone, start, tie, end, start, "__prev_end", "__next_start")
    gap_before = elapsed(F.col("__prev_end"), F.col(start), "HOUR")
    gap_after = elapsed(F.col(end), F.col("__next_start"), "HOUR")
    return (
        with_n.withColumn(
            "repeated_phone_24H", F.when(gap_before <= hours, F.lit(1)).otherwise(F.lit(0)).cast("int")
        )
        .withColumn("cause_recall_phone_24H", F.when(gap_after <= hours, F.lit(1)).otherwise(F.lit(0)).cast("int"))
        .drop("__prev_end", "__next_start")
    )


def call_summary(detail: DataFrame) -> DataFrame:
    """The 20-column call summary: per-call aggregates plus re-contact flags between calls."""
    return recontact_flags(summarise_calls(detail)).select(*SUMMARY_COLUMNS)


SUMMARY_COLUMNS = [
    "ivr_id",
    "phone_number",
    "ivr_result",
    "vdn_aggregation",
    "start_date",
    "end_date",
    "total_duration",
    "customer_segment",
    "ivr_language",
    "steps_module",
    "module_aggregation",
    "document_type",
    "document_identification",
    "customer_phone",
    "billing_account_id",
    "masiva_lg",
    "info_by_phone_lg",
    "info_by_dni_lg",
    "repeated_phone_24H",
    "cause_recall_phone_24H",
]


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "ivr_calls"),
        read_table(spark, folder, "ivr_modules"),
        read_table(spark, folder, "ivr_steps"),
    )


# ---------------------------------------------------------------- jobs


def ivr_calls_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The call export with one current version per call id."""
    return latest_calls(read_table(spark, folder, "ivr_calls")).select(*CALL_COLUMNS)


CALLS_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ivr_id ORDER BY
    end_date DESC NULLS LAST, total_duration DESC NULLS LAST,
    phone_number ASC NULLS LAST, ivr_result ASC NULLS LAST, vdn_label ASC NULLS LAST,
    start_date ASC NULLS LAST, customer_segment ASC NULLS LAST, ivr_language ASC NULLS LAST,
    steps_module ASC NULLS LAST, module_aggregation ASC NULLS LAST) AS rn
  FROM ivr_calls) WHERE rn = 1
"""


def ivr_detail(spark: SparkSession, folder: str, table: str = "ivr_detail") -> DataFrame:
    """Build the per-step detail table and replace the stored ``table`` with it.

    The table is bucketed by call id so the call summary reads it without a shuffle.
    """
    calls, modules, steps = _inputs(spark, folder)
    return replace_table(call_detail(calls, modules, steps), table, bucket_by="calls_ivr_id")


DETAIL_SQL = """
WITH c AS ({calls_latest}),
m AS (SELECT DISTINCT * FROM ivr_modules),
s AS (SELECT DISTINCT * FROM ivr_steps)
SELECT c.ivr_id AS calls_ivr_id, c.phone_number AS calls_phone_number, c.ivr_result AS calls_ivr_result,
  c.vdn_label AS calls_vdn_label, c.start_date AS calls_start_date,
  strftime(c.start_date, '%Y%m%d') AS calls_start_date_id, c.end_date AS calls_end_date,
  strftime(c.end_date, '%Y%m%d') AS calls_end_date_id, c.total_duration AS calls_total_duration,
  c.customer_segment AS calls_customer_segment, c.ivr_language AS calls_ivr_language,
  c.steps_module AS calls_steps_module, c.module_aggregation AS calls_module_aggregation,
  m.module_sequece, m.module_name, m.module_duration, m.module_result, s.step_sequence,
  s.step_name, s.step_result, s.step_description_error, s.document_type,
  s.document_identification, s.customer_phone, s.billing_account_id
FROM c JOIN m ON m.ivr_id = c.ivr_id
JOIN s ON s.ivr_id = m.ivr_id AND s.module_sequece = m.module_sequece
""".replace("{calls_latest}", CALLS_LATEST_SQL)


def ivr_summary(spark: SparkSession, folder: str, table: str = "ivr_summary") -> DataFrame:
    """Build the detail table, summarise every call from it and replace the stored summary."""
    detail = ivr_detail(spark, folder)
    return replace_table(call_summary(detail), table)


SUMMARY_SQL = """
WITH d AS ({detail}),
per_call AS (
  SELECT calls_ivr_id AS ivr_id, any_value(calls_phone_number) AS phone_number,
    any_value(calls_ivr_result) AS ivr_result, any_value(calls_vdn_label) AS vdn_label,
    any_value(calls_start_date) AS start_date, any_value(calls_end_date) AS end_date,
    any_value(calls_customer_segment) AS customer_segment, any_value(calls_ivr_language) AS ivr_language,
    any_value(calls_steps_module) AS steps_module,
    string_agg(DISTINCT module_name, ', ' ORDER BY module_name) AS module_aggregation,
    max(document_type) AS document_type, max(document_identification) AS document_identification,
    max(customer_phone) AS customer_phone, max(billing_account_id) AS billing_account_id,
    max(CASE WHEN module_name = 'AVERIA_MASIVA' THEN 1 ELSE 0 END)::INT AS masiva_lg,
    max(CASE WHEN step_name = 'CUSTOMERINFOBYPHONE.TX' AND step_description_error IS NULL THEN 1 ELSE 0 END)::INT
      AS info_by_phone_lg,
    max(CASE WHEN step_name = 'CUSTOMERINFOBYDNI.TX' AND step_description_error IS NULL THEN 1 ELSE 0 END)::INT
      AS info_by_dni_lg
  FROM d GROUP BY calls_ivr_id),
nb AS (
  SELECT *,
    CASE WHEN phone_number IS NULL THEN NULL ELSE lag(end_date) OVER (PARTITION BY phone_number ORDER BY start_date, ivr_id) END AS prev_end,
    CASE WHEN phone_number IS NULL THEN NULL ELSE lead(start_date) OVER (PARTITION BY phone_number ORDER BY start_date, ivr_id) END AS next_start
  FROM per_call)
SELECT ivr_id, phone_number, ivr_result,
  CASE WHEN starts_with(vdn_label, 'ATC') THEN 'FRONT' WHEN starts_with(vdn_label, 'TECH') THEN 'TECH'
       WHEN vdn_label = 'ABSORPTION' THEN 'ABSORPTION' ELSE 'RESTO' END AS vdn_aggregation,
  start_date, end_date, date_sub('second', start_date, end_date) AS total_duration,
  customer_segment, ivr_language, steps_module, module_aggregation, document_type,
  document_identification, customer_phone, billing_account_id, masiva_lg, info_by_phone_lg, info_by_dni_lg,
  CASE WHEN date_sub('hour', prev_end, start_date) <= 24 THEN 1 ELSE 0 END::INT AS repeated_phone_24H,
  CASE WHEN date_sub('hour', end_date, next_start) <= 24 THEN 1 ELSE 0 END::INT AS cause_recall_phone_24H
FROM nb
""".replace("{detail}", DETAIL_SQL)


def ivr_recontact_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Re-contact flags computed over detail rows, as the source warehouse does.

    Every detail row takes part, so a call with several steps is its own
    neighbour and gets both flags.  Flags are then the maximum over the
    call's rows.
    """
    # a call's rows follow each other, so only whether it has a second one matters
    per_call = call_detail(*_inputs(spark, folder)).groupBy(F.col("calls_ivr_id").alias("ivr_id")).agg(
        F.any_value("calls_phone_number").alias("phone_number"),
        F.any_value("calls_start_date").alias("start_date"),
        F.any_value("calls_end_date").alias("end_date"),
        F.count(F.lit(1)).alias("steps"),
    )
    own_neighbour = (
        F.col("phone_number").isNotNull() & (F.col("steps") > 1) & (elapsed("end_date", "start_date", "HOUR") <= RECONTACT_HOURS)
    )
    flagged = recontact_flags(per_call)
    return flagged.select(
        "ivr_id",
        "phone_number",
        *[F.when(own_neighbour, 1).otherwise(F.col(c)).cast("int").alias(c) for c in ("repeated_phone_24H", "cause_recall_phone_24H")],
    )


RECONTACT_BY_STEP_SQL = """
WITH d AS ({detail}),
nb AS (
  SELECT calls_ivr_id AS ivr_id, calls_phone_number AS phone_number, calls_start_date AS s, calls_end_date AS e,
    CASE WHEN calls_phone_number IS NULL THEN NULL ELSE lag(calls_end_date) OVER w END AS prev_end,
    CASE WHEN calls_phone_number IS NULL THEN NULL ELSE lead(calls_start_date) OVER w END AS next_start
  FROM d
  WINDOW w AS (PARTITION BY calls_phone_number ORDER BY calls_start_date, calls_ivr_id, module_sequece,
    step_sequence, step_name NULLS LAST, step_result NULLS LAST, step_description_error NULLS LAST,
    document_type NULLS LAST, document_identification NULLS LAST, customer_phone NULLS LAST,
    billing_account_id NULLS LAST))
SELECT ivr_id, any_value(phone_number) AS phone_number,
  max(CASE WHEN date_sub('hour', prev_end, s) <= 24 THEN 1 ELSE 0 END)::INT AS repeated_phone_24H,
  max(CASE WHEN date_sub('hour', e, next_start) <= 24 THEN 1 ELSE 0 END)::INT AS cause_recall_phone_24H
FROM nb GROUP BY ivr_id
""".replace("{detail}", DETAIL_SQL)


def ivr_daily_routing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per UTC day and routing class, with phone coverage and distinct phones."""
    calls = latest_calls(read_table(spark, folder, "ivr_calls"))
    return calls.groupBy(
        utc_date_key("start_date", spark).alias("start_date_id"), routing_class("vdn_label").alias("vdn_aggregation")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("phone_number").alias("calls_with_phone"),
        F.count_distinct("phone_number").alias("distinct_phones"),
    )


ROUTING_CASE_SQL = (
    "CASE WHEN starts_with(vdn_label, 'ATC') THEN 'FRONT' WHEN starts_with(vdn_label, 'TECH') THEN 'TECH' "
    "WHEN vdn_label = 'ABSORPTION' THEN 'ABSORPTION' ELSE 'RESTO' END"
)

DAILY_ROUTING_COUNTS_SQL = f"""
WITH c AS ({CALLS_LATEST_SQL})
SELECT strftime(start_date, '%Y%m%d') AS start_date_id, {ROUTING_CASE_SQL} AS vdn_aggregation,
  count(*) AS calls, count(phone_number) AS calls_with_phone, count(DISTINCT phone_number) AS distinct_phones
FROM c GROUP BY 1, 2
"""


def register_clean_integer(spark: SparkSession) -> None:
    """Register ``clean_integer`` as a named SQL function (NULL becomes -999999)."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION clean_integer(x BIGINT) RETURNS BIGINT "
        "RETURN coalesce(x, CAST(-999999 AS BIGINT))"
    )


def ivr_clean_integer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Current calls with NULL counts and durations replaced through the named SQL function."""
    register_clean_integer(spark)
    calls = latest_calls(read_table(spark, folder, "ivr_calls"))
    return calls.select(
        "ivr_id",
        F.call_function("clean_integer", F.col("total_duration")).alias("total_duration_clean"),
        clean_integer("steps_module").alias("steps_module_clean"),
    )


CLEAN_INTEGER_FIELDS_SQL = f"""
WITH c AS ({CALLS_LATEST_SQL})
SELECT ivr_id, coalesce(total_duration, -999999)::BIGINT AS total_duration_clean,
  coalesce(steps_module, -999999)::BIGINT AS steps_module_clean FROM c
"""


def ivr_daily_callers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct callers per UTC day, estimated on days with more than 100, and exact calls."""
    calls = read_table(spark, folder, "ivr_calls").withColumn("start_date_id", utc_date_key("start_date", spark))
    callers = distinct_estimates(calls, "start_date_id", "phone_number", "approx_callers").withColumnRenamed("start_date_id", "day")
    per_day = calls.groupBy("start_date_id").agg(F.count_distinct("ivr_id").alias("calls"))
    return per_day.join(callers, F.col("start_date_id").eqNullSafe(F.col("day"))).select("start_date_id", "approx_callers", "calls")


DAILY_CALLERS_SQL = """
SELECT strftime(start_date, '%Y%m%d') AS start_date_id, count(DISTINCT phone_number) AS approx_callers,
  count(DISTINCT ivr_id) AS calls
FROM ivr_calls GROUP BY 1
"""


def ivr_duration_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of call duration per routing class.

    Greenwald-Khanna summaries merge partially per task; ``accuracy`` bounds
    the rank error at n/accuracy.
    """
    calls = latest_calls(read_table(spark, folder, "ivr_calls"))
    dur = elapsed("start_date", "end_date", "SECOND")
    q = F.percentile_approx(dur, [0.25, 0.5, 0.75, 0.95], accuracy)
    out = (
        calls.where(F.col("end_date").isNotNull())
        .groupBy(routing_class("vdn_label").alias("vdn_aggregation"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    )
    return out.select(
        "vdn_aggregation",
        "n",
        *[F.col("__q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def ivr_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Module and step keys held by more than one row, with their distinct row counts.

    Equal rows are counted before any shuffle, so a key repeated many times
    stays small; only keys and counts then move to their key.
    """
    _, modules, steps = _inputs(spark, folder)

    def violations(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = per_row.groupBy(*keys).agg(
            F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        out = per_key.where(F.col("rows") > 1).withColumn("table_name", F.lit(name))
        if "step_sequence" not in keys:
            out = out.withColumn("step_sequence", F.lit(None).cast("bigint"))
        return out.select("table_name", "ivr_id", "module_sequece", "step_sequence", "rows", "distinct_rows")

    return violations(modules, ["ivr_id", "module_sequece"], "ivr_modules").unionByName(
        violations(steps, ["ivr_id", "module_sequece", "step_sequence"], "ivr_steps")
    )


KEY_VIOLATIONS_SQL = """
SELECT 'ivr_modules' AS table_name, ivr_id, module_sequece, NULL::BIGINT AS step_sequence,
  count(*) AS rows, count(DISTINCT (ivr_id, module_sequece, module_name, module_duration, module_result)) AS distinct_rows
FROM ivr_modules GROUP BY ivr_id, module_sequece HAVING count(*) > 1
UNION ALL
SELECT 'ivr_steps', ivr_id, module_sequece, step_sequence, count(*),
  count(DISTINCT (ivr_id, module_sequece, step_sequence, step_name, step_result, step_description_error,
    document_type, document_identification, customer_phone, billing_account_id))
FROM ivr_steps GROUP BY ivr_id, module_sequece, step_sequence HAVING count(*) > 1
"""


def ivr_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Module keys whose call is missing and step keys whose module is missing."""
    calls, modules, steps = _inputs(spark, folder)
    call_ids = calls.select("ivr_id")
    module_keys = modules.select("ivr_id", "module_sequece")
    lost_modules = modules.join(call_ids, "ivr_id", "left_anti").groupBy("ivr_id", "module_sequece").agg(
        F.count(F.lit(1)).alias("rows")
    )
    lost_steps = steps.join(module_keys, ["ivr_id", "module_sequece"], "left_anti").groupBy(
        "ivr_id", "module_sequece"
    ).agg(F.count(F.lit(1)).alias("rows"))
    return lost_modules.select(F.lit("ivr_modules").alias("table_name"), "ivr_id", "module_sequece", "rows").unionByName(
        lost_steps.select(F.lit("ivr_steps").alias("table_name"), "ivr_id", "module_sequece", "rows")
    )


ORPHANS_SQL = """
SELECT 'ivr_modules' AS table_name, ivr_id, module_sequece, count(*) AS rows FROM ivr_modules m
WHERE NOT EXISTS (SELECT 1 FROM ivr_calls c WHERE c.ivr_id = m.ivr_id) GROUP BY ivr_id, module_sequece
UNION ALL
SELECT 'ivr_steps', ivr_id, module_sequece, count(*) FROM ivr_steps s
WHERE NOT EXISTS (SELECT 1 FROM ivr_modules m WHERE m.ivr_id = s.ivr_id AND m.module_sequece = s.module_sequece)
GROUP BY ivr_id, module_sequece
"""


def ivr_call_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Number every current call 1..N by start time, then call id, across the whole table."""
    calls = latest_calls(read_table(spark, folder, "ivr_calls")).select("ivr_id", "start_date")
    return global_row_number(calls, ["start_date", "ivr_id"]).select("ivr_id", "start_date", "row_number")


CALL_NUMBERING_SQL = f"""
WITH c AS ({CALLS_LATEST_SQL})
SELECT ivr_id, start_date, row_number() OVER (ORDER BY start_date, ivr_id) AS row_number FROM c
"""


def ivr_top_callers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` phone numbers with the most distinct calls (ties to the smaller number)."""
    calls = read_table(spark, folder, "ivr_calls").where(F.col("phone_number").isNotNull())
    per_phone = calls.groupBy("phone_number").agg(F.count_distinct("ivr_id").alias("calls"))
    top = top_n(per_phone, k, [F.col("calls").desc(), F.col("phone_number").asc()])
    return top.select("rank", "phone_number", "calls")


TOP_CALLERS_SQL = """
SELECT row_number() OVER (ORDER BY calls DESC, phone_number)::INT AS rank, phone_number, calls FROM (
  SELECT phone_number, count(DISTINCT ivr_id) AS calls FROM ivr_calls WHERE phone_number IS NOT NULL
  GROUP BY phone_number ORDER BY calls DESC, phone_number LIMIT 10)
"""


def ivr_recontact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Re-contact and massive-fault rates per routing class and customer segment, from the stored summary."""
    summary = ivr_summary(spark, folder)
    return summary.groupBy("vdn_aggregation", "customer_segment").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("repeated_phone_24H") == 1, 1)).alias("repeated"),
        F.count(F.when(F.col("cause_recall_phone_24H") == 1, 1)).alias("recalled"),
        (F.count(F.when(F.col("repeated_phone_24H") == 1, 1)) / F.count(F.lit(1))).alias("repeat_rate"),
        (F.count(F.when(F.col("cause_recall_phone_24H") == 1, 1)) / F.count(F.lit(1))).alias("recall_rate"),
        F.avg("total_duration").alias("mean_duration"),
        F.count(F.when(F.col("masiva_lg") == 1, 1)).alias("masiva"),
    )


RECONTACT_REPORT_SQL = """
WITH s AS ({summary})
SELECT vdn_aggregation, customer_segment, count(*) AS calls,
  count(*) FILTER (WHERE repeated_phone_24H = 1) AS repeated,
  count(*) FILTER (WHERE cause_recall_phone_24H = 1) AS recalled,
  (count(*) FILTER (WHERE repeated_phone_24H = 1))::DOUBLE / count(*) AS repeat_rate,
  (count(*) FILTER (WHERE cause_recall_phone_24H = 1))::DOUBLE / count(*) AS recall_rate,
  avg(total_duration) AS mean_duration, count(*) FILTER (WHERE masiva_lg = 1) AS masiva
FROM s GROUP BY 1, 2
""".replace("{summary}", SUMMARY_SQL)


def ivr_repeat_callers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the phones that called again within 24 hours, with their calls and repeats that day.

    A repeat counts on the day it starts.
    """
    summary = call_summary(call_detail(*_inputs(spark, folder)))
    return (
        summary.where(F.col("phone_number").isNotNull())
        .groupBy(utc_date_key("start_date", spark).alias("start_date_id"), "phone_number")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("repeated_phone_24H") == 1).alias("repeat_calls"))
        .where("repeat_calls > 0")
    )


REPEAT_CALLERS_DAILY_SQL = """
WITH s AS ({summary})
SELECT strftime(start_date, '%Y%m%d') AS start_date_id, phone_number, count(*) AS calls,
  count(*) FILTER (WHERE repeated_phone_24H = 1) AS repeat_calls
FROM s WHERE phone_number IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE repeated_phone_24H = 1) > 0
""".replace("{summary}", SUMMARY_SQL)


def ivr_module_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per module name: calls passing through it, module rows and their mean and total duration.

    Repeated module rows count once; modules of calls missing from the call
    export are left out.
    """
    calls, modules, _ = _inputs(spark, folder)
    known = modules.distinct().join(calls.select("ivr_id").distinct(), "ivr_id", "left_semi")
    return known.groupBy("module_name").agg(
        F.count_distinct("ivr_id").alias("calls"),
        F.count(F.lit(1)).alias("modules"),
        F.avg("module_duration").alias("mean_duration"),
        F.sum("module_duration").alias("total_duration"),
    )


MODULE_STATS_SQL = """
WITH m AS (SELECT DISTINCT * FROM ivr_modules), k AS (SELECT * FROM m WHERE ivr_id IN (SELECT ivr_id FROM ivr_calls))
SELECT module_name, count(DISTINCT ivr_id) AS calls, count(*) AS modules, avg(module_duration) AS mean_duration,
  sum(module_duration)::BIGINT AS total_duration
FROM k GROUP BY module_name
"""


def ivr_step_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per step name: distinct steps, steps that reported an error, and the error share."""
    # copies are steps of one call; dealt by call first, no task keeps the distinct rows of a large part of a file in memory
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = read_table(spark, folder, "ivr_steps").repartition(parts, "ivr_id").distinct()
    return steps.groupBy("step_name").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count("step_description_error").alias("errors"),
    ).withColumn("error_rate", F.col("errors") / F.col("steps"))


STEP_ERROR_RATES_SQL = """
SELECT step_name, count(*) AS steps, count(step_description_error) AS errors,
  count(step_description_error) / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM ivr_steps) GROUP BY step_name
"""


# ---------------------------------------------------------------- menu paths and recorded totals


def ivr_call_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose recorded duration, module count or module list disagrees with their times and module rows."""
    calls = latest_calls(read_table(spark, folder, "ivr_calls"))
    modules = read_table(spark, folder, "ivr_modules").distinct()
    place = F.struct(F.col("module_sequece").isNull(), "module_sequece", F.col("module_name").alias("name"))
    names = F.array_sort(F.collect_list(F.when(F.col("module_name").isNotNull(), place)))
    per_call = modules.groupBy("ivr_id").agg(F.count(F.lit(1)).alias("n"), names.alias("places"))
    seconds = F.expr("(unix_micros(end_date) - unix_micros(start_date)) div 1000000")
    listed = F.when(F.size("places") > 0, F.array_join("places.name", "; "))
    check = lambda name, recorded, found: F.struct(
        F.lit(name).alias("check_name"), recorded.cast("string").alias("recorded"), found.cast("string").alias("found")
    )
    checks = F.array(
        check("duration", F.col("total_duration"), seconds),
        check("module_count", F.col("steps_module"), F.coalesce("n", F.lit(0))),
        check("module_names", F.col("module_aggregation"), listed),
    )
    return calls.join(per_call, "ivr_id", "left").select("ivr_id", F.inline(checks)).where(~F.col("recorded").eqNullSafe(F.col("found")))


CALL_RECONCILIATION_SQL = f"""
WITH c AS ({CALLS_LATEST_SQL}),
m AS (SELECT ivr_id, count(*) AS n, string_agg(module_name, '; ' ORDER BY module_sequece NULLS LAST, module_name) AS names
  FROM (SELECT DISTINCT * FROM ivr_modules) GROUP BY ivr_id),
k AS (SELECT * FROM c LEFT JOIN m USING (ivr_id)),
a AS (SELECT ivr_id, 'duration' AS check_name, total_duration::VARCHAR AS recorded,
    ((epoch_us(end_date) - epoch_us(start_date)) // 1000000)::VARCHAR AS found FROM k
  UNION ALL SELECT ivr_id, 'module_count', steps_module::VARCHAR, coalesce(n, 0)::VARCHAR FROM k
  UNION ALL SELECT ivr_id, 'module_names', module_aggregation, names FROM k)
SELECT * FROM a WHERE recorded IS DISTINCT FROM found
"""


def ivr_module_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from each menu module to the next, with entries and exits.

    Counts per call come first, on the layout that ordering a call's modules needs anyway.
    """
    modules = read_table(spark, folder, "ivr_modules").distinct()
    path = Window.partitionBy("ivr_id").orderBy(F.col("module_sequece").asc_nulls_last(), F.col("module_name").asc_nulls_last())
    name = F.col("module_name")
    move = lambda start, end: F.struct(start.alias("from_module"), end.alias("to_module"))
    placed = modules.select(
        "ivr_id", name, F.lag(F.struct(name)).over(path).alias("before"), F.lead(F.lit(True)).over(path).isNull().alias("last")
    )
    entered = move(F.when(F.col("before").isNull(), "(start)").otherwise(F.col("before.module_name")), name)
    left = F.when(F.col("last"), move(name, F.lit("(end)")))
    moves = placed.select("ivr_id", F.inline(F.array_compact(F.array(entered, left))))
    per_call = moves.groupBy("ivr_id", "from_module", "to_module").agg(F.count(F.lit(1)).alias("n"))
    flow = per_call.groupBy("from_module", "to_module").agg(F.sum("n").alias("moves"), F.count("ivr_id").alias("calls"))
    return flow.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_module")))


MODULE_FLOW_SQL = """
WITH m AS (SELECT ivr_id, module_name,
    row_number() OVER w AS place, lag(module_name) OVER w AS before, count(*) OVER (PARTITION BY ivr_id) AS n
  FROM (SELECT DISTINCT * FROM ivr_modules)
  WINDOW w AS (PARTITION BY ivr_id ORDER BY module_sequece NULLS LAST, module_name NULLS LAST)),
v AS (SELECT ivr_id, CASE WHEN place = 1 THEN '(start)' ELSE before END AS from_module, module_name AS to_module FROM m
  UNION ALL SELECT ivr_id, module_name, '(end)' FROM m WHERE place = n)
SELECT from_module, to_module, count(*) AS moves, count(DISTINCT ivr_id) AS calls,
  count(*) / sum(count(*)) OVER (PARTITION BY from_module) AS share
FROM v GROUP BY from_module, to_module
"""


# ---------------------------------------------------------------- calls in progress


def hourly_peak(calls: DataFrame) -> DataFrame:
    """Calls started and the most calls in progress at once, for each UTC hour in which a call starts.

    A call is in progress from its start up to, but not including, its end.  Calls without an end, or that end before
    they start, are left out.  Starts and ends are summed per moment and per hour first, so the running count inside
    an hour never holds its calls, and the count carried from hour to hour walks one row per hour of history.
    """
    valid = calls.where("end_date >= start_date")
    change = F.explode(
        F.array(
            F.struct(F.col("start_date").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("started")),
            F.struct(F.col("end_date").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
            # the count at the first moment of an hour matters even if nothing happens then
            F.struct(F.date_trunc("hour", "start_date").alias("moment"), F.lit(0).alias("change"), F.lit(0).alias("started")),
        )
    )
    moments = valid.select(change.alias("c")).groupBy("c.moment").agg(F.sum("c.change").alias("change"), F.sum("c.started").alias("started"))
    moments = moments.withColumn("hour", F.date_trunc("hour", "moment"))
    running = moments.withColumn("level", F.sum("change").over(Window.partitionBy("hour").orderBy("moment")))
    hours = running.groupBy("hour").agg(F.sum("started").alias("calls_started"), F.max("level").alias("highest"), F.sum("change").alias("net"))
    before = F.sum("net").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    peaks = hours.withColumn("peak", F.coalesce(before, F.lit(0)) + F.col("highest"))
    return peaks.where("calls_started > 0").select("hour", "calls_started", "peak")


def ivr_hourly_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The most calls in progress at once in each hour, to plan phone lines."""
    return hourly_peak(latest_calls(read_table(spark, folder, "ivr_calls")))


HOURLY_PEAK_SQL = f"""
WITH calls AS (SELECT start_date AS s, end_date AS e FROM ({CALLS_LATEST_SQL}) WHERE end_date >= start_date),
hours AS (SELECT date_trunc('hour', s) AS hour, count(*) AS calls_started FROM calls GROUP BY 1),
moments AS (SELECT DISTINCT date_trunc('hour', s) AS hour, s AS m FROM calls UNION SELECT hour, hour FROM hours),
levels AS (SELECT hour, m, count(s) AS level FROM moments LEFT JOIN calls ON s <= m AND e > m GROUP BY ALL)
SELECT hour, any_value(calls_started) AS calls_started, max(level) AS peak FROM hours JOIN levels USING (hour) GROUP BY hour
"""
