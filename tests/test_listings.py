"""Listing cleaning and descriptive jobs against DuckDB and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabkit.plans import listings as L
from tests.oracle import assert_frames_match, duckdb_result

EXACT = [
    ("listings_clean", L.listings_clean, L.CLEAN_SQL, None),
    ("listings_zipcode_clean", L.listings_zipcode_clean, L.ZIPCODE_SQL, None),
    ("listings_describe", L.listings_describe, L.DESCRIBE_SQL, ["column_name"]),
    ("listings_distinct_counts", L.listings_distinct_counts, L.DISTINCT_COUNTS_SQL, None),
    ("listings_amenity_counts", L.listings_amenity_counts, L.AMENITY_COUNTS_SQL, ["amenities"]),
    ("listings_frequent_neighbourhoods", L.listings_frequent_neighbourhoods, L.FREQUENT_NEIGHBOURHOODS_SQL, None),
    ("listings_property_type_mode", L.listings_property_type_mode, L.PROPERTY_TYPE_MODE_SQL, None),
    ("listings_area_zero_share", L.listings_area_zero_share, L.AREA_ZERO_SHARE_SQL, None),
    ("listings_top_neighbourhoods_by_price", L.listings_top_neighbourhoods_by_price, L.TOP_NEIGHBOURHOODS_BY_PRICE_SQL, None),
    ("listings_neighbourhood_profile", L.listings_neighbourhood_profile, L.NEIGHBOURHOOD_PROFILE_SQL, None),
    ("listings_price_histogram", L.listings_price_histogram, L.PRICE_HISTOGRAM_SQL, ["bin"]),
    ("listings_price_per_m2_by_neighbourhood", L.listings_price_per_m2_by_neighbourhood, L.PRICE_PER_M2_SQL, ["neighbourhood"]),
    ("listings_price_box_stats", L.listings_price_box_stats, L.PRICE_BOX_STATS_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,key", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duckdb_result(folder, sql), rel=1e-9, abs_=1e-9, key=key)


def test_null_profile(spark, odd):
    got = L.listings_null_profile(spark, odd).toPandas().set_index("column_name")
    raw = duckdb_result(odd, "SELECT * FROM listings")
    assert set(got.index) == set(raw.columns)
    for c in raw.columns:
        missing = int(raw[c].isna().sum())
        assert got.loc[c, "missing"] == missing
        assert got.loc[c, "missing_pct"] == pytest.approx(round(100 * missing / len(raw), 2))
    assert got.loc["listing_id", "data_type"] == "bigint"
    assert got.loc["accommodates", "data_type"] == "int"


def test_zipcode_examples(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("2804",), ("280013",), ("08001",), ("28001\n28001",), ("-",), ("28",), ("",)], "z string")
    got = [r[0] for r in df.select(L.clean_zipcode(F.col("z"))).collect()]
    assert got == ["28004", "28013", None, "28001", None, None, None]


def test_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "p double")
    got = {r.bin: r["count"] for r in L.histogram(df, "p", 5).collect()}
    assert got == {1: 2, 2: 0, 3: 0, 4: 0, 5: 1}


def test_density_close_to_exact_sum(spark, sf001):
    got = L.listings_price_density(spark, sf001).toPandas()
    raw = duckdb_result(sf001, "SELECT room_type, price FROM listings WHERE price IS NOT NULL")
    for room, grp in got.groupby("room_type"):
        x = raw.loc[raw.room_type == room, "price"].to_numpy()
        n = len(x)
        sd = x.std(ddof=1)
        q1, q3 = np.quantile(x, [0.25, 0.75])
        scale = min(sd, (q3 - q1) / 1.34) if q3 > q1 else sd
        bw = 0.9 * scale * n ** -0.2
        assert grp["bw"].iloc[0] == pytest.approx(bw, rel=1e-9)
        grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, 512)
        exact = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (n * bw * math.sqrt(2 * math.pi))
        grp = grp.sort_values("point")
        assert np.allclose(grp["x"].to_numpy(), grid, rtol=1e-9, atol=1e-9)
        assert np.max(np.abs(grp["density"].to_numpy() - exact)) <= 0.01 * exact.max()


def test_zipcode_with_a_final_newline_stays(spark):
    rows = spark.createDataFrame([("2804\n",), ("2804",)], "z string")
    assert [r.z for r in rows.select(L.clean_zipcode(F.col("z")).alias("z")).collect()] == ["2804\n", "28004"]


def test_histogram_by_group(spark):
    """Made-up values: groups share the bins of all values, a missing group counts, one without values doesn't."""
    rows = [("a", 0.0), ("a", 1.0), ("a", 10.0), (None, 5.1), ("b", None)]
    df = spark.createDataFrame(rows, "kind string, v double")
    got = {(r.kind, r.bin): (r.lower, r["count"]) for r in L.histogram(df, "v", 2, by="kind").collect()}
    assert got == {("a", 1): (0.0, 2), ("a", 2): (5.0, 1), (None, 1): (0.0, 0), (None, 2): (5.0, 1)}
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in L.histogram(same, "v").collect()] == [(1, 3.0, 3.0, 2)]
