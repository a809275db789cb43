"""Fleet normalisation and country ranking jobs against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabkit.plans import fleet, happiness
from tests.oracle import assert_frames_match, duckdb_result

EXACT = [
    ("fleet_cars", fleet.fleet_cars, fleet.CARS_SQL),
    ("fleet_policies", fleet.fleet_policies, fleet.POLICIES_SQL),
    ("fleet_services", fleet.fleet_services, fleet.SERVICES_SQL),
    ("fleet_policy_report", fleet.fleet_policy_report, fleet.POLICY_REPORT_SQL),
    ("fleet_key_violations", fleet.fleet_key_violations, fleet.KEY_VIOLATIONS_SQL),
    ("fleet_service_cost_by_currency", fleet.fleet_service_cost_by_currency, fleet.SERVICE_COST_SQL),
    ("fleet_service_cost_by_car", fleet.fleet_service_cost_by_car, fleet.SERVICE_COST_BY_CAR_SQL),
    ("fleet_normalize", fleet.fleet_normalize, fleet.NORMALIZE_SQL),
    ("happiness_top_country", happiness.happiness_top_country, happiness.TOP_COUNTRY_SQL),
    ("happiness_region_leaders", happiness.happiness_region_leaders, happiness.REGION_LEADERS_SQL),
    ("happiness_region_leader_single", happiness.happiness_region_leader_single, happiness.REGION_LEADER_SINGLE_SQL),
    ("happiness_most_frequent_leader", happiness.happiness_most_frequent_leader, happiness.MOST_FREQUENT_LEADER_SQL),
    ("happiness_gdp_leader_rank", happiness.happiness_gdp_leader_rank, happiness.GDP_LEADER_RANK_SQL),
    ("happiness_gdp_change", happiness.happiness_gdp_change, happiness.GDP_CHANGE_SQL),
    ("happiness_leader_history", happiness.happiness_leader_history, happiness.LEADER_HISTORY_SQL),
    ("happiness_region_stats", happiness.happiness_region_stats, happiness.REGION_STATS_SQL),
    ("title_leaderboard", happiness.title_leaderboard, happiness.TITLE_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duckdb_result(folder, sql), rel=1e-9)


def test_dimension_members_and_ids(spark, odd):
    got = fleet.fleet_dimensions(spark, odd)
    members = got.drop("id").toPandas()
    exp = duckdb_result(odd, fleet.DIMENSIONS_SQL)
    assert len(members) == len(exp)
    dup_ids = got.groupBy("dimension", "id").count().where(F.col("count") > 1).count()
    assert dup_ids == 0


def test_model_name_under_two_brands_gives_two_members(spark):
    # made-up fleet rows for the test
    rows = [
        ("P1", "G1", "B1", "Sport", None, "red", "I1", 1, None, 10.0, "EUR", 100, None, 1000),
        ("P2", "G2", "B2", "Sport", None, "red", "I1", 2, None, 12.0, "EUR", 200, None, 2000),
        ("P2", "G2", "B2", "Sport", None, "red", "I1", 2, None, 12.0, "EUR", 200, None, 2000),
        (None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    schema = (
        "matricula string, grupo string, marca string, modelo string, fecha_compra date, color string, "
        "aseguradora string, n_poliza bigint, fecha_alta_seguro date, importe_revision float, moneda string, "
        "kms_revision int, fecha_revision date, kms_totales int"
    )
    raw = spark.createDataFrame(rows, schema)
    dims = fleet.dimensions(raw)
    models = dims.where("dimension = 'modelo'").orderBy("parent").collect()
    assert [(r.name, r.parent, r.grandparent) for r in models] == [("Sport", "B1", "G1"), ("Sport", "B2", "G2")]
    assert fleet.services(raw).count() == 2
    assert fleet.cars(raw).count() == 2
