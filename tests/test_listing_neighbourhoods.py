"""Neighbourhood jobs, pairwise correlation and given flats against DuckDB, NumPy and brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tabkit.operators.distributions import clopper_pearson
from tabkit.plans import listing_neighbourhoods as N
from tabkit.plans.listing_space import nearest_to_given
from tabkit.plans.listing_stats import linkage_merges, pairwise_correlation
from tests.oracle import assert_frames_match, duckdb_result


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_zipcode_neighbourhoods(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duckdb_result(folder, N.ZIPCODE_NEIGHBOURHOODS_SQL)
    assert_frames_match(N.listings_zipcode_neighbourhoods(spark, folder), expected, key=["zipcode_clean", "neighbourhood"])


def test_three_bedroom_share(spark, odd):
    got = N.listings_neighbourhood_three_bedroom_share(spark, odd).collect()
    sql = """SELECT neighbourhood_cleansed AS g, count(*) FILTER (bedrooms = 3) AS x, count(*) AS n FROM listings
      WHERE room_type = 'Entire home/apt' AND bedrooms IS NOT NULL GROUP BY 1"""
    expected = {None if pd.isna(g) else g: (x, n) for g, x, n in duckdb_result(odd, sql).itertuples(index=False)}
    assert {r.neighbourhood: (r.successes, r.trials) for r in got} == expected
    assert all((r.ci_low, r.ci_high) == pytest.approx(clopper_pearson(r.successes, r.trials)) for r in got)


def test_densities_cover_one(spark, sf001):
    got = N.listings_neighbourhood_densities(spark, sf001).toPandas()
    for _, curve in got.groupby(["neighbourhood", "measure"]):
        curve = curve.sort_values("point")
        assert len(curve) == 512 and np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.01)


def test_linkage_merges_in_order():
    points = {"a": 0.0, "b": 1.0, "c": 3.0, "d": 7.0}
    merges = linkage_merges(list(points), {(x, y): abs(points[x] - points[y]) for x in points for y in points})
    assert merges == [(1.0, ["a"], ["b"]), (3.0, ["a", "b"], ["c"]), (7.0, ["a", "b", "c"], ["d"])]


def test_dendrogram_joins_all(spark, sf001):
    got = N.listings_neighbourhood_dendrogram(spark, sf001).toPandas().sort_values("merge")
    assert got.height.is_monotonic_increasing
    assert len(got.cluster_a.iloc[-1]) + len(got.cluster_b.iloc[-1]) == len(got) + 1


def test_categories_equal_indicator_columns(spark):
    rng = np.random.default_rng(2)
    x, level = rng.normal(size=200), rng.choice(["b b", "a.x", "c"], 200)
    y = 2 * x + np.select([level == "b b", level == "c"], [3.0, -1.0]) + rng.normal(size=200)
    rows = spark.createDataFrame(pd.DataFrame({"x": x, "level": level, "y": y}))
    got = N.fit_with_categories(rows, "y", ["x"], "level").collect()
    assert [r.term for r in got] == ["(Intercept)", "x", "level=b b", "level=c"]
    design = np.column_stack([np.ones(200), x, level == "b b", level == "c"]).astype(float)
    assert [r.estimate for r in got] == pytest.approx(np.linalg.lstsq(design, y, rcond=None)[0].tolist())
    assert N.fit_with_categories(rows.where("x is null"), "y", ["x"], "level").count() == 0


def test_area_cluster_model(spark, sf001):
    got = N.listings_area_cluster_model(spark, sf001).toPandas()
    assert got.term.tolist()[:8] == ["(Intercept)", *N.AREA_FEATURES] and got.estimate.notna().any()


def test_pairwise_correlation_equals_pandas(spark):
    rng = np.random.default_rng(3)
    frame = pd.DataFrame(rng.normal(size=(60, 3)), columns=list("abc")).mask(rng.random((60, 3)) < 0.3)
    frame["flat"], frame["gone"] = 1.0, np.nan
    rows = spark.createDataFrame([[None if pd.isna(v) else v for v in r] for r in frame.values.tolist()], "a double, b double, c double, flat double, gone double")
    got = pairwise_correlation(rows, list(frame)).toPandas()
    assert len(got) == 25
    for r in got.itertuples():
        both = frame[[r.var_a]].notna().values[:, 0] & frame[[r.var_b]].notna().values[:, 0]
        assert r.n == both.sum()
        if {r.var_a, r.var_b} & {"flat", "gone"}:
            assert pd.isna(r.r)
        else:
            assert r.r == pytest.approx(np.corrcoef(frame[r.var_a][both], frame[r.var_b][both])[0, 1])


def test_nearest_to_given_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    points = pd.DataFrame({"id": range(300), "x": rng.integers(0, 6, 300).astype(float), "y": rng.integers(0, 6, 300).astype(float), "same": 1.0})
    given = pd.DataFrame({"x": [0.0, 2.5, 9.0], "y": [1.0, 2.5, 9.0], "same": [1.0, 2.0, 3.0]})
    got = nearest_to_given(spark.createDataFrame(points).repartition(4), "id", spark.createDataFrame(given), ["x", "y", "same"]).toPandas()
    for q in given.itertuples():
        far = np.sqrt(((points.x - q.x) / points.x.std()) ** 2 + ((points.y - q.y) / points.y.std()) ** 2).round(12)
        expected = sorted(zip(far, points.id))[:5]
        mine = got[(got.x == q.x) & (got.y == q.y)].sort_values("rank")
        assert mine.id.tolist() == [i for _, i in expected] and mine.distance.tolist() == pytest.approx([d for d, _ in expected])
