"""Listings by neighbourhood: postcodes, home sizes, density curves, the cluster tree and what adds area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.operators.frames import filter_finite
from tabkit.operators.linear import complete, fit_ols, fit_table
from tabkit.plans.listing_stats import (
    linkage_merges,
    listings_area_distance_matrix,
    listings_neighbourhood_clusters,
    proportion_test,
)
from tabkit.plans.listings import SQFT_TO_M2, WHOLE_HOME, ZIPCODE_SQL, clean, clean_zipcode, kernel_density, listings
from tabkit.sources.tables import replace_table

AREA_FEATURES = ["accommodates", "bathrooms", "bedrooms", "beds", "price", "guests_included", "extra_people"]


def whole_homes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows of homes let as a whole."""
    return listings(spark, folder).where(F.col("room_type") == WHOLE_HOME)


def listings_zipcode_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhoods that occur with each cleaned postcode, with listing counts."""
    pairs = (
        listings(spark, folder)
        .groupBy(clean_zipcode(F.col("zipcode")).alias("zipcode_clean"), F.col("neighbourhood_cleansed").alias("neighbourhood"))
        .agg(F.count(F.lit(1)).alias("listings"))
        .where("zipcode_clean is not null")
    )
    return pairs.withColumn("zipcode_listings", F.sum("listings").over(Window.partitionBy("zipcode_clean")))


ZIPCODE_NEIGHBOURHOODS_SQL = f"""
WITH codes AS ({ZIPCODE_SQL}),
pairs AS (SELECT zipcode_clean, neighbourhood_cleansed AS neighbourhood, count(*) AS listings
  FROM listings JOIN codes USING (zipcode) WHERE zipcode_clean IS NOT NULL GROUP BY zipcode_clean, neighbourhood_cleansed)
SELECT *, sum(listings) OVER (PARTITION BY zipcode_clean)::BIGINT AS zipcode_listings FROM pairs
"""


def listings_neighbourhood_three_bedroom_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of whole homes with three bedrooms in each neighbourhood, with an exact 95% interval."""
    homes = whole_homes(spark, folder).where("bedrooms is not null").withColumn("neighbourhood", F.col("neighbourhood_cleansed"))
    return proportion_test(homes, F.col("bedrooms") == 3, F.lit(True), by=["neighbourhood"]).drop("p_value")


def listings_neighbourhood_densities(spark: SparkSession, folder: str) -> DataFrame:
    """Density curves of nightly price and of area over the whole homes of each neighbourhood."""
    homes = whole_homes(spark, folder).select(
        F.col("neighbourhood_cleansed").alias("neighbourhood"), "price", F.round(F.col("square_feet") * SQFT_TO_M2, 2).alias("square_meters")
    )
    curves = [
        kernel_density(filter_finite(homes, measure), measure, "neighbourhood").withColumn("measure", F.lit(measure))
        for measure in ("price", "square_meters")
    ]
    return curves[0].union(curves[1]).select("neighbourhood", "measure", "point", "x", "density", "bw")


def listings_neighbourhood_dendrogram(spark: SparkSession, folder: str) -> DataFrame:
    """Merge tree of the neighbourhoods by complete linkage of their area distances.

    One row per merge, with its height and the members of both clusters.  The
    distances, one per pair of neighbourhoods, are linked on the driver; where
    one is undefined there is no tree.
    """
    matrix = listings_area_distance_matrix(spark, folder).collect()
    distances = {(r.neighbourhood_a, r.neighbourhood_b): r.distance for r in matrix}
    names = sorted({a for a, _ in distances}, key=str.encode)
    merges = [] if None in distances.values() else linkage_merges(names, distances)
    rows = [(i, height, a, b) for i, (height, a, b) in enumerate(merges, 1)]
    return spark.createDataFrame(rows, "merge int, height double, cluster_a array<string>, cluster_b array<string>")


def fit_with_categories(rows: DataFrame, target: str, features: list[str], category: str) -> DataFrame:
    """Least squares on ``features`` and the levels of ``category``, one row per term.

    Levels enter as indicators, named ``category=level``, in byte order; the
    first is the baseline.  Levels must be few: each is a column of the fit.
    Without complete rows there is no output.
    """
    known = rows.where(complete([target, *features, category]))
    levels = sorted((r[0] for r in known.select(category).distinct().collect()), key=str.encode)[1:]
    indicators = {f"__level_{i}": level for i, level in enumerate(levels)}
    coded = known.select(target, *features, *((F.col(category) == level).cast("int").alias(name) for name, level in indicators.items()))
    fit = fit_ols(coded, target, [*features, *indicators])
    fit.terms = [f"{category}={indicators[t]}" if t in indicators else t for t in fit.terms]
    return fit_table(rows.sparkSession, fit).where("n > 0").select("term", "estimate", "std_error", "t_value", "p_value", "n", "r_squared")


def listings_area_cluster_model(spark: SparkSession, folder: str, table: str = "listings_clustered") -> DataFrame:
    """Label every listing with its neighbourhood's cluster, store that, and fit area on size, price and cluster."""
    clusters = listings_neighbourhood_clusters(spark, folder).select("neighbourhood", "cluster")
    labelled = replace_table(clean(spark, folder).join(F.broadcast(clusters), "neighbourhood", "left"), table)
    return fit_with_categories(labelled, "square_meters", AREA_FEATURES, "cluster")
