"""Country wellbeing rankings and tournament titles.

Two inputs: a country-year panel of wellbeing measures and the latest
one-row-per-country report.  The questions are rankings (top country,
leaders per region, most frequent yearly leader), cross-metric positions and
changes between periods.  Intermediate scalars stay one-row DataFrames joined
into the next step, so nothing is collected to the driver and names are
matched as data, never pasted into query text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.operators.rows import keep_first, rows_at_group_max
from tabkit.sources.tables import read_table


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_report")


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_panel")


def top_row(df: DataFrame, value: str, tie: str) -> DataFrame:
    """The single row with the highest non-null ``value``; ties to the smallest ``tie``."""
    return df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc(), F.col(tie).asc()).limit(1)


def happiness_top_country(spark: SparkSession, folder: str) -> DataFrame:
    """The happiest country of the latest report (ties to the smallest name)."""
    return top_row(_report(spark, folder), "ladder_score", "country_name").select(
        "country_name", "regional_indicator", "ladder_score"
    )


TOP_COUNTRY_SQL = """
SELECT country_name, regional_indicator, ladder_score FROM country_report
WHERE ladder_score IS NOT NULL ORDER BY ladder_score DESC, country_name LIMIT 1
"""


def happiness_region_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Every country at its region's maximum ladder score (ties all kept)."""
    return rows_at_group_max(_report(spark, folder), ["regional_indicator"], "ladder_score").select(
        "regional_indicator", "country_name", "ladder_score"
    )


REGION_LEADERS_SQL = """
SELECT r.regional_indicator, r.country_name, r.ladder_score FROM country_report r
JOIN (SELECT regional_indicator, max(ladder_score) AS m FROM country_report GROUP BY 1) g
  ON g.regional_indicator = r.regional_indicator AND r.ladder_score = g.m
"""


def happiness_region_leader_single(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one leader per region: highest score, then smallest name."""
    report = _report(spark, folder).where(F.col("ladder_score").isNotNull())
    return keep_first(
        report, ["regional_indicator"], [F.col("ladder_score").desc(), F.col("country_name").asc()]
    ).select("regional_indicator", "country_name", "ladder_score")


REGION_LEADER_SINGLE_SQL = """
SELECT regional_indicator, country_name, ladder_score FROM (
  SELECT *, row_number() OVER (PARTITION BY regional_indicator ORDER BY ladder_score DESC, country_name) AS rn
  FROM country_report WHERE ladder_score IS NOT NULL) WHERE rn = 1
"""


def happiness_most_frequent_leader(spark: SparkSession, folder: str) -> DataFrame:
    """The country that led the yearly ladder ranking most often (all tied leaders of a year count)."""
    leaders = rows_at_group_max(_panel(spark, folder), ["year"], "life_ladder")
    counts = leaders.groupBy("country_name").agg(F.count(F.lit(1)).alias("years_led"))
    return counts.orderBy(F.col("years_led").desc(), F.col("country_name").asc()).limit(1)


MOST_FREQUENT_LEADER_SQL = """
WITH m AS (SELECT year, max(life_ladder) AS top FROM country_panel GROUP BY year)
SELECT p.country_name, count(*) AS years_led FROM country_panel p JOIN m ON m.year = p.year AND p.life_ladder = m.top
GROUP BY p.country_name ORDER BY years_led DESC, p.country_name LIMIT 1
"""


def position_of(rows: DataFrame, target: DataFrame, before) -> DataFrame:
    """1-based position of ``target``'s single row in a sort of ``rows``.

    ``before(r, t)`` tells whether row ``r`` sorts before the target ``t``.
    The target is one row, broadcast to every task; the position is a count,
    so the sort itself never runs.
    """
    t = target.select([F.col(c).alias(f"t_{c}") for c in target.columns])
    joined = rows.crossJoin(F.broadcast(t))
    return joined.agg(
        (F.count_if(before(F.col, lambda c: F.col(f"t_{c}"))) + 1).alias("position"),
        F.count(F.lit(1)).alias("countries"),
    )


def happiness_gdp_leader_rank(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """Where the richest country of ``year`` sits in that year's ladder ranking."""
    rows = _panel(spark, folder).where(F.col("year") == year)
    richest = top_row(rows, "log_gdp_per_capita", "country_name").select(
        "country_name", "log_gdp_per_capita", "life_ladder"
    )

    def before(r, t):
        # countries without a ladder value come last
        ladder, own = (F.coalesce(c("life_ladder"), F.lit(float("-inf"))) for c in (r, t))
        return (ladder > own) | ((ladder == own) & (r("country_name") < t("country_name")))

    pos = position_of(rows.select("country_name", "life_ladder"), richest, before)
    return richest.crossJoin(pos).select("country_name", "log_gdp_per_capita", "life_ladder", "position", "countries")


GDP_LEADER_RANK_SQL = """
WITH y AS (SELECT *, coalesce(life_ladder, '-inf'::DOUBLE) AS ladder FROM country_panel WHERE year = 2020),
r AS (SELECT * FROM y WHERE log_gdp_per_capita IS NOT NULL ORDER BY log_gdp_per_capita DESC, country_name LIMIT 1)
SELECT r.country_name, r.log_gdp_per_capita, r.life_ladder,
  (SELECT count(*) FROM y WHERE y.ladder > r.ladder
     OR (y.ladder = r.ladder AND y.country_name < r.country_name)) + 1 AS position,
  (SELECT count(*) FROM y) AS countries
FROM r
"""


def percent_change(old: F.Column, new: F.Column) -> list[F.Column]:
    """``(new - old) / old * 100`` (NULL when old is 0 or NULL), its magnitude and direction."""
    pct = F.try_divide(new - old, old) * 100
    direction = F.when(pct > 0, "up").when(pct < 0, "down").when(pct == 0, "flat")
    return [pct.alias("pct_change"), F.abs(pct).alias("magnitude"), direction.alias("direction")]


def happiness_gdp_change(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """Change of mean logged GDP per head from the panel's ``year`` to the latest report."""
    before = _panel(spark, folder).where(F.col("year") == year).agg(F.avg("log_gdp_per_capita").alias("mean_before"))
    after = _report(spark, folder).agg(F.avg("logged_gdp_per_capita").alias("mean_after"))
    both = before.crossJoin(after)
    return both.select("mean_before", "mean_after", *percent_change(F.col("mean_before"), F.col("mean_after")))


GDP_CHANGE_SQL = """
WITH b AS (SELECT avg(log_gdp_per_capita) AS mean_before FROM country_panel WHERE year = 2020),
a AS (SELECT avg(logged_gdp_per_capita) AS mean_after FROM country_report),
x AS (SELECT mean_before, mean_after,
  CASE WHEN mean_before = 0 THEN NULL ELSE (mean_after - mean_before) / mean_before * 100 END AS pct FROM b, a)
SELECT mean_before, mean_after, pct AS pct_change, abs(pct) AS magnitude,
  CASE WHEN pct > 0 THEN 'up' WHEN pct < 0 THEN 'down' WHEN pct = 0 THEN 'flat' END AS direction FROM x
"""


def happiness_leader_history(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """The latest life-expectancy leader's value in the panel's ``year`` (NULL if absent)."""
    leader = top_row(_report(spark, folder), "healthy_life_expectancy", "country_name").select(
        "country_name", F.col("healthy_life_expectancy").alias("value_latest")
    )
    history = _panel(spark, folder).where(F.col("year") == year).select(
        "country_name", F.col("healthy_life_expectancy_at_birth").alias(f"value_{year}")
    )
    return leader.join(history, "country_name", "left").select("country_name", "value_latest", f"value_{year}")


LEADER_HISTORY_SQL = """
WITH l AS (SELECT country_name, healthy_life_expectancy AS value_latest FROM country_report
  WHERE healthy_life_expectancy IS NOT NULL ORDER BY healthy_life_expectancy DESC, country_name LIMIT 1)
SELECT l.country_name, l.value_latest, p.healthy_life_expectancy_at_birth AS value_2019
FROM l LEFT JOIN country_panel p ON p.country_name = l.country_name AND p.year = 2019
"""


def happiness_region_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Country count and ladder-score mean (also rounded), minimum and maximum per region."""
    return _report(spark, folder).groupBy("regional_indicator").agg(
        F.count(F.lit(1)).alias("countries"),
        F.avg("ladder_score").alias("mean_score"),
        F.round(F.avg("ladder_score"), 2).alias("mean_score_2dp"),
        F.min("ladder_score").alias("min_score"),
        F.max("ladder_score").alias("max_score"),
    )


REGION_STATS_SQL = """
SELECT regional_indicator, count(*) AS countries, avg(ladder_score) AS mean_score,
  round(avg(ladder_score), 2) AS mean_score_2dp, min(ladder_score) AS min_score, max(ladder_score) AS max_score
FROM country_report GROUP BY 1
"""


def title_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per team, most first; rank breaks ties by team name."""
    counts = read_table(spark, folder, "title_winners").groupBy("winner").agg(F.count(F.lit(1)).alias("titles"))
    w = Window.orderBy(F.col("titles").desc(), F.col("winner").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "winner", "titles")


TITLE_LEADERBOARD_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, winner)::INT AS rank, winner, count(*) AS titles
FROM title_winners GROUP BY winner
"""
