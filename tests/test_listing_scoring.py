"""Price scores: whole tables, no listing scored by itself, and the stored model."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabkit.plans.listing_scoring import fit_price_model, listings_price_scoring, predict_prices, score_prices
from tabkit.plans.listings import listings
from tabkit.session import scratch_path


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_row_is_scored_well(spark, request, which):
    folder = request.getfixturevalue(which)
    got = listings_price_scoring(spark, folder).toPandas()
    given = listings(spark, folder).toPandas()
    assert sorted(map(str, zip(got.listing_id, got.price))) == sorted(map(str, zip(given.listing_id, given.price)))
    assert got.predicted_price.map(math.isfinite).all()
    assert (got.difference.isna() == got.price.isna()).all()
    priced = got[got.price.notna()]
    assert len(priced) >= 1000
    assert 1 - (priced.difference**2).sum() / ((priced.price - priced.price.mean()) ** 2).sum() >= 0.8
    copies = given[given.duplicated(keep=False)].listing_id
    assert got[got.listing_id.isin(copies)].groupby(["listing_id", "price"], dropna=False).predicted_price.nunique().max() == 1


def test_a_listing_never_teaches_its_own_score(spark, sf0001):
    rows = listings(spark, sf0001)
    one = rows.where("price is not null").orderBy("listing_id").first().listing_id
    raised = rows.withColumn("price", F.when(F.col("listing_id") == one, F.col("price") + 100_000).otherwise(F.col("price")))
    scores = [
        score_prices(df, scratch_path(spark, "model")).where(F.col("listing_id") == one).first().predicted_price for df in (rows, raised)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_stored_model_scores_rows_with_gaps_and_new_categories(spark, sf0001):
    rows = listings(spark, sf0001)
    path = scratch_path(spark, "model")
    model = fit_price_model(rows)
    model.write().save(path)
    new = rows.limit(3)
    for c in rows.columns:
        if c not in ("listing_id", "room_type"):
            new = new.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    new = new.withColumn("room_type", F.lit("Tent")).union(rows.limit(3))
    expected = [r.predicted_price for r in predict_prices(new, model).collect()]
    got = [r.predicted_price for r in predict_prices(new, PipelineModel.load(path)).collect()]
    assert got == expected and all(map(math.isfinite, got))


def test_tables_with_few_or_no_prices(spark, sf0001):
    rows = listings(spark, sf0001)
    unpriced = rows.withColumn("price", F.lit(None).cast("double"))
    assert {r.predicted_price for r in score_prices(unpriced, scratch_path(spark, "model")).collect()} == {None}
    assert score_prices(rows.limit(0), scratch_path(spark, "model")).count() == 0
    # one priced listing: it has no peers, all others take its price
    one = rows.where("price > 0").limit(1)
    got = score_prices(one.union(unpriced), scratch_path(spark, "model"))
    assert got.where("price is not null").first().predicted_price is None
    assert all(math.isfinite(r.predicted_price) for r in got.where("price is null").collect())
