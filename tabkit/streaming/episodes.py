"""Contact episodes: each caller's calls, grouped as long as the next follows within a day of the last one's end.

Calls arrive as a stream, late ones and newer versions included.  Two tables are
kept, both in one folder per start day of a call: the current version of each
call, and stretches, the calls of one phone that belong together within one
hour.  A batch rewrites only the days on which its calls start or started so far.

Whether a stretch goes on from the one before it shows when the episodes are
read.  So a late call never sets off a chain of rewrites, and the reader joins at
most a few rows for each hour of a phone's history, however busy its line is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.columns import elapsed, routing_class, utc_date_key
from tabkit.plans.ivr import CALLS_LATEST_SQL, RECONTACT_HOURS, ROUTING_CASE_SQL, latest_calls
from tabkit.plans.ivr_deliveries import NO_DAY, replace_days, stored_days, with_day
from tabkit.streaming.jobs import file_stream
from tabkit.streaming.state import run_to_completion


def _joined(parts: DataFrame, within: list[str]) -> DataFrame:
    """Merge neighbouring parts of a phone's history, ordered by their first call, unless a long pause lies between."""
    order = Window.partitionBy(*within).orderBy("start_date", "first_ivr_id")
    goes_on = elapsed(F.lag("last_end").over(order), F.col("start_date"), "HOUR") <= RECONTACT_HOURS
    opens = F.when(goes_on, 0).otherwise(1)  # the first part and one after an open end have nothing to go on from
    place = F.struct("start_date", "first_ivr_id")

    def first(c: str) -> Column:
        return F.min_by(c, place).alias(c)

    def last(c: str) -> Column:
        return F.max_by(c, place).alias(c)

    numbered = parts.withColumn("opens", opens).withColumn("part", F.sum("opens").over(order))
    return numbered.groupBy(*within, "part").agg(
        first("first_ivr_id"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        last("last_end"),
        F.sum("calls").alias("calls"),
        first("first_vdn_aggregation"),
        last("last_vdn_aggregation"),
    ).drop("part")


def stretches(calls: DataFrame) -> DataFrame:
    """The calls of each phone and hour, merged where they follow each other; ``calls`` has one row per call."""
    routing = routing_class(F.col("vdn_label"))
    single = calls.where("phone_number IS NOT NULL").select(
        "phone_number",
        F.date_trunc("hour", "start_date").alias("hour"),
        F.col("ivr_id").alias("first_ivr_id"),
        "start_date",
        "end_date",
        F.col("end_date").alias("last_end"),
        F.lit(1).cast("bigint").alias("calls"),
        routing.alias("first_vdn_aggregation"),
        routing.alias("last_vdn_aggregation"),
    )
    return _joined(single, ["phone_number", "hour"]).drop("hour")


def contact_episodes(
    spark: SparkSession, source: str, state: str, stop_after: int | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Read call files as they arrive below ``source`` and return the episodes of all calls so far.

    ``state`` is a folder that all executors reach; a later run with the same one goes on where the last stopped.
    Calls without a phone number belong to no episode.  The order in which calls and versions come doesn't matter.
    """
    schema = spark.read.parquet(source).schema
    parts_schema = stretches(spark.createDataFrame([], schema)).schema
    day = F.coalesce(utc_date_key("start_date", spark), F.lit(NO_DAY))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = stored_days(session, f"{state}/calls", with_day(schema))
        so_far = known.select("ivr_id", "day").join(batch.select("ivr_id").distinct(), "ivr_id", "left_semi").select("day")
        # a few days, or as many as the calendar has; as literals they prune the folders to read
        days = sorted(r.day for r in batch.select(day.alias("day")).union(so_far).distinct().collect())
        if not days:
            return
        touched = session.createDataFrame([(d,) for d in days], "day string")
        current = latest_calls(known.where(F.col("day").isin(days)).drop("day").unionByName(batch))
        # the calls come last: they tell which days a batch that runs again has to touch
        replace_days(stretches(current).withColumn("day", day), f"{state}/stretches", "day", touched)
        replace_days(current.withColumn("day", day), f"{state}/calls", "day", touched)

    run_to_completion(file_stream(spark, source, schema, files_per_batch), handle, f"{state}/checkpoint", stop_after)
    episodes = _joined(stored_days(spark, f"{state}/stretches", parts_schema), ["phone_number"])
    return episodes.select(
        "first_ivr_id", "phone_number", "start_date", "end_date", "calls", "first_vdn_aggregation", "last_vdn_aggregation"
    )


EPISODES_SQL = f"""
WITH calls AS (SELECT *, {ROUTING_CASE_SQL} AS routing FROM ({CALLS_LATEST_SQL}) WHERE phone_number IS NOT NULL),
paused AS (SELECT *, coalesce(start_date - lag(end_date) OVER w < INTERVAL 25 HOUR, false) AS goes_on FROM calls
  WINDOW w AS (PARTITION BY phone_number ORDER BY start_date, ivr_id)),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY phone_number ORDER BY start_date, ivr_id) AS episode FROM paused)
SELECT first(ivr_id ORDER BY start_date, ivr_id) AS first_ivr_id, phone_number, min(start_date) AS start_date, max(end_date) AS end_date,
  count(*) AS calls, first(routing ORDER BY start_date, ivr_id) AS first_vdn_aggregation,
  last(routing ORDER BY start_date, ivr_id) AS last_vdn_aggregation
FROM numbered GROUP BY phone_number, episode
"""
