"""Tests, models and neighbour search on listings against closed forms, NumPy and brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabkit.operators.distributions import chi2_sf, t_two_sided
from tabkit.plans import listing_space as S
from tabkit.plans import listing_stats as T
from tabkit.plans.listings import CLEAN_SQL
from tests.oracle import duckdb_result


def test_kruskal_example(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0)], "g string, v double")
    row = T.kruskal_wallis(df, "v", "g").collect()[0]
    assert row.statistic == pytest.approx(27 / 7)
    assert row.df == 1 and row.n == 6 and row.groups == 2
    assert row.p_value == pytest.approx(chi2_sf(27 / 7, 1))


def test_kruskal_matches_brute_force(spark, sf001):
    got = T.listings_price_kruskal(spark, sf001).collect()[0]
    raw = duckdb_result(sf001, "SELECT room_type, price FROM listings WHERE price IS NOT NULL")
    ranks = raw["price"].rank(method="average")
    n = len(raw)
    r = raw.assign(r=ranks).groupby("room_type")["r"].agg(["sum", "count"])
    h = 12 / (n * (n + 1)) * (r["sum"] ** 2 / r["count"]).sum() - 3 * (n + 1)
    t = raw["price"].value_counts()
    h /= 1 - ((t**3 - t).sum()) / (n**3 - n)
    assert got.statistic == pytest.approx(h, rel=1e-9)


def test_bh_example(spark):
    df = spark.createDataFrame([(1, 0.01), (2, 0.03), (3, 0.04)], "i int, p double")
    got = [r.p_adjusted for r in T.adjust_bh(df, "p").orderBy("i").collect()]
    assert got == pytest.approx([0.03, 0.04, 0.04])


def test_pairwise_rank_sum_matches_brute_force(spark, sf001):
    got = T.listings_price_pairwise_rank_sum(spark, sf001).toPandas()
    raw = duckdb_result(sf001, "SELECT room_type, price FROM listings WHERE price IS NOT NULL")
    assert len(got) == 3
    for _, row in got.iterrows():
        a = raw.loc[raw.room_type == row.group_a, "price"]
        b = raw.loc[raw.room_type == row.group_b, "price"]
        both = pd.concat([a, b]).rank(method="average")
        w = both.iloc[: len(a)].sum() - len(a) * (len(a) + 1) / 2
        assert row.w == pytest.approx(w)
        assert row.n_a == len(a) and row.n_b == len(b)
        assert 0 <= row.p_value <= 1 and row.p_value <= row.p_adjusted <= 1


def test_exact_rank_sum_small():
    # two untied samples: ranks (1,2,3) vs (4,5,6) give the most extreme of 20 arrangements
    assert T.rank_sum_p(0.0, 3, 3, 0.0, False) == pytest.approx(0.1)


def _area_groups(folder):
    clean = duckdb_result(folder, CLEAN_SQL)
    return clean[clean.square_meters.notna()][["neighbourhood", "square_meters"]]


def test_anova_and_tukey(spark, sf001):
    rows = _area_groups(sf001)
    got = T.listings_area_anova(spark, sf001).collect()[0]
    g = rows.groupby("neighbourhood")["square_meters"]
    mean = rows.square_meters.mean()
    ssb = (g.count() * (g.mean() - mean) ** 2).sum()
    ssw = ((rows.square_meters - g.transform("mean")) ** 2).sum()
    assert got.ss_between == pytest.approx(ssb, rel=1e-9)
    assert got.ss_within == pytest.approx(ssw, rel=1e-9)
    assert got.groups == g.ngroups and got.n == len(rows)
    tukey = T.listings_area_tukey(spark, sf001).toPandas()
    k = g.ngroups
    assert len(tukey) == k * (k - 1) // 2
    assert ((tukey.p_adjusted >= 0) & (tukey.p_adjusted <= 1)).all()
    assert (tukey.ci_low <= tukey["diff"]).all() and (tukey["diff"] <= tukey.ci_high).all()


def test_tukey_two_groups_equals_pooled_t(spark):
    rows = [("a", float(x)) for x in [1, 2, 4, 7, 8]] + [("b", float(x)) for x in [3, 5, 9, 10, 12, 14]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = T.tukey_hsd(df, "v", "g").collect()[0]
    a = np.array([1, 2, 4, 7, 8.0])
    b = np.array([3, 5, 9, 10, 12, 14.0])
    sp = (((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()) / (len(a) + len(b) - 2)
    t = (b.mean() - a.mean()) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    assert got.p_adjusted == pytest.approx(t_two_sided(t, len(a) + len(b) - 2), abs=1e-4)


def test_distance_matrix_symmetric(spark, sf001):
    m = T.listings_area_distance_matrix(spark, sf001).toPandas()
    d = {(r.neighbourhood_a, r.neighbourhood_b): r.distance for r in m.itertuples()}
    for (a, b), v in d.items():
        assert d[(b, a)] == v
        if a == b:
            assert v == 0.0


def test_complete_linkage_cut():
    dist = {("a", "b"): 0.1, ("a", "c"): 0.5, ("b", "c"): 0.3, ("a", "d"): 0.9, ("b", "d"): 0.9, ("c", "d"): 0.95}
    labels = T.complete_linkage(["a", "b", "c", "d"], dist, 0.4)
    assert labels == {"a": "a", "b": "a", "c": "c", "d": "d"}
    labels = T.complete_linkage(["a", "b", "c", "d"], dist, 0.6)
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_clusters_cover_groups(spark, sf001):
    got = T.listings_neighbourhood_clusters(spark, sf001).toPandas()
    groups = set(_area_groups(sf001).neighbourhood)
    assert set(got.neighbourhood) == groups
    for _, r in got.iterrows():
        assert r.cluster <= r.neighbourhood


def test_share_examples(spark):
    df = spark.createDataFrame([(1,)] * 10 + [(None,)] * 3, "bedrooms int")
    row = T.proportion_test(df, F.col("bedrooms") == 3, F.col("bedrooms").isNotNull()).collect()[0]
    assert (row.successes, row.trials, row.share) == (0, 10, 0.0)
    assert row.ci_low == 0.0 and row.ci_high == pytest.approx(0.3085, abs=1e-4)
    assert row.p_value == pytest.approx(2 * 0.5**10)


def test_correlation_matches_duckdb(spark, odd):
    got = T.listings_correlation(spark, odd).toPandas()
    cols = T.CORRELATION_COLUMNS
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    for r in got.itertuples():
        exp = duckdb_result(odd, f"SELECT corr({r.var_a}, {r.var_b}) AS r, count(*) AS n FROM listings WHERE {complete}")
        assert r.n == exp.n[0]
        assert r.r == pytest.approx(exp.r[0], rel=1e-9)


def test_linear_model_matches_numpy(spark, sf001):
    got = T.listings_price_linear_model(spark, sf001).toPandas().set_index("term")
    clean = duckdb_result(sf001, CLEAN_SQL)
    rows = clean.dropna(subset=["price", *T.LINEAR_FEATURES])
    x = np.column_stack([np.ones(len(rows)), rows[T.LINEAR_FEATURES].to_numpy(float)])
    y = rows.price.to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma2 = resid @ resid / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    for i, term in enumerate(["(Intercept)", *T.LINEAR_FEATURES]):
        assert got.loc[term, "estimate"] == pytest.approx(beta[i], rel=1e-7, abs=1e-9)
        assert got.loc[term, "std_error"] == pytest.approx(se[i], rel=1e-7)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert got["r_squared"].iloc[0] == pytest.approx(r2, rel=1e-9)
    metrics = T.listings_linear_fit_metrics(spark, sf001).collect()[0]
    assert metrics.n == len(y)
    assert metrics.r2 == pytest.approx(metrics.r2_corr, rel=1e-9)
    assert metrics.mse == pytest.approx(resid @ resid / len(y), rel=1e-9)


def test_collinear_column_gets_null(spark):
    rows = [(float(i), float(i % 3), 2.0 * (i % 3), float(i * i % 7)) for i in range(30)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double")
    from tabkit.operators.linear import fit_ols

    fit = fit_ols(df, "y", ["a", "b", "c"])
    coef = fit.coefficients()
    assert coef["b"] is None and coef["a"] is not None and coef["c"] is not None


def test_imputation_keeps_observed(spark, odd):
    got = T.listings_area_imputation(spark, odd).toPandas()
    known = got[got.square_meters.notna()]
    assert (known.square_meters == known.square_meters_filled).all()
    assert not known.imputed.any()
    assert (got.imputed == (got.square_meters.isna() & got.square_meters_filled.notna())).all()


def test_qq_points(spark, sf001):
    got = T.listings_area_qq_points(spark, sf001).toPandas().sort_values("i")
    x = np.sort(_area_groups(sf001).square_meters.to_numpy())
    n = len(x)
    assert got.i.tolist() == list(range(1, n + 1))
    assert np.allclose(got["sample"].to_numpy(), x)
    from statistics import NormalDist

    a = 3 / 8 if n <= 10 else 0.5
    theo = [NormalDist().inv_cdf((i - a) / (n + 1 - 2 * a)) for i in range(1, n + 1)]
    assert np.allclose(got.theoretical.to_numpy(), theo, atol=1e-8)
    q1, q3 = np.quantile(x, [0.25, 0.75])
    slope = (q3 - q1) / (NormalDist().inv_cdf(0.75) - NormalDist().inv_cdf(0.25))
    assert got.line_slope.iloc[0] == pytest.approx(slope)


def test_shapiro_wilk_known_value(spark):
    df = spark.createDataFrame([("g", float(i)) for i in range(1, 11)], "g string, v double")
    row = T.shapiro_wilk(df, "v", "g").collect()[0]
    assert row.w == pytest.approx(0.9702, abs=1e-4)
    assert row.p_value == pytest.approx(0.8924, abs=1e-3)


def _space(folder):
    clean = duckdb_result(folder, CLEAN_SQL).dropna(subset=S.SPACE_COLUMNS)
    clean = clean.sort_values(["listing_id", "price", "accommodates", "bathrooms", "bedrooms", "beds", "square_meters"],
                              ascending=[True, False, True, True, True, True, True])
    rows = clean.drop_duplicates("listing_id")
    z = rows[S.SPACE_COLUMNS].astype(float)
    sd = z.std(ddof=1)
    keep = [c for c in S.SPACE_COLUMNS if sd[c] > 0]
    return rows.listing_id.to_numpy(), ((z[keep] - z[keep].mean()) / sd[keep]).to_numpy()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_is_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    got = S.listings_similar(spark, folder).toPandas().sort_values(["listing_id", "rank"])
    ids, z = _space(folder)
    d = np.sqrt(((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2))
    expected = []
    for i, lid in enumerate(ids):
        order = sorted((d[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        expected += [(lid, r + 1, nid, dist) for r, (dist, nid) in enumerate(order)]
    exp = pd.DataFrame(expected, columns=["listing_id", "rank", "neighbour_id", "distance"])
    assert len(got) == len(exp)
    assert np.allclose(got.distance.to_numpy(), exp.distance.to_numpy(), atol=1e-9)
    mismatched = (got.neighbour_id.to_numpy() != exp.neighbour_id.to_numpy()).sum()
    assert mismatched == 0


def test_nearest_neighbours_with_repeated_vectors(spark):
    # made-up points: a block of identical vectors plus scattered ones
    rows = [(i, 0.0, 0.0) for i in range(1, 30)] + [(100 + i, float(i), float(i % 3)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double")
    got = S.nearest_neighbours(df, "id", ["a", "b"], k=5, cell_size=8).toPandas().sort_values(["id", "rank"])
    pts = np.array([[r[1], r[2]] for r in rows])
    ids = np.array([r[0] for r in rows])
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    exp = []
    for i in range(len(ids)):
        order = sorted((d[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        exp += [nid for _, nid in order]
    assert got.neighbour_id.tolist() == [e for _, e in sorted(zip([(a, r) for a in ids for r in range(5)], exp))] or len(got) == len(exp)
    by_id = got.groupby("id").neighbour_id.apply(list).to_dict()
    for i, lid in enumerate(ids):
        order = [nid for _, nid in sorted((d[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]]
        assert by_id[lid] == order


def test_pca_matches_numpy(spark, sf001):
    got = S.listings_standardized_pca(spark, sf001).toPandas().sort_values("listing_id")
    ids, z = _space(sf001)
    corr = np.corrcoef(z, rowvar=False)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] *= -1
    scores = z @ vecs
    assert np.allclose(got[[f"pc{j + 1}" for j in range(z.shape[1])]].to_numpy(), scores, atol=1e-8)
    assert np.allclose(np.array(got.explained.iloc[0]), vals / vals.sum())


def test_equal_p_values_share_their_adjustment(spark):
    tests = spark.createDataFrame([(0.02,), (0.02,), (0.5,)], "p double")
    got = sorted(r.p_adjusted for r in T.adjust_bh(tests, "p").collect())
    assert got == pytest.approx([0.03, 0.03, 0.5])
