"""Rental listings: cleaning, profiles, frequencies and distribution summaries.

The scraped table is dirty (duplicated listings, blank and malformed postcodes,
implausible areas, empty amenity items).  These jobs clean it into the
analysis table and describe it: missing values, numeric summaries, category
frequencies, histograms, box-plot statistics and kernel densities.  Every
statistic is one aggregation or an exact distributed order statistic from
:mod:`tabkit.operators.ranks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.columns import count_items
from tabkit.operators.frames import conditional_share, mode_with_count
from tabkit.operators.ranks import exact_quantiles
from tabkit.operators.rows import top_n
from tabkit.sources.tables import read_table, replace_table

SQFT_TO_M2 = 0.092903
MAIN_CITY = "Valmora"
WHOLE_HOME = "Entire home/apt"
MIN_PLAUSIBLE_M2 = 20.0

DESCRIBE_COLUMNS = [
    "accommodates", "bathrooms", "bedrooms", "beds", "square_feet", "price", "security_deposit", "cleaning_fee",
    "guests_included", "extra_people", "minimum_nights", "maximum_nights", "number_of_reviews",
    "review_scores_rating", "latitude", "longitude", "host_total_listings_count",
]
CATEGORICAL_COLUMNS = [
    "city", "neighbourhood", "neighbourhood_cleansed", "zipcode", "property_type", "room_type", "bed_type",
    "cancellation_policy",
]
CLEAN_COLUMNS = [
    "listing_id", "neighbourhood", "accommodates", "bathrooms", "bedrooms", "beds", "price", "square_meters",
    "guests_included", "extra_people", "review_scores_rating", "latitude", "longitude",
]


def listings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listings table."""
    return read_table(spark, folder, "listings")


def clean_listings(raw: DataFrame, city: str = MAIN_CITY, room_type: str = WHOLE_HOME) -> DataFrame:
    """The analysis table: one city's whole homes, area in m², implausible areas blanked.

    Area is square feet × 0.092903 rounded to two decimals, then NULL where
    0 or at most 20 m² (the row stays).  Neighbourhoods with no area on any
    kept row are dropped with an anti join on a per-neighbourhood flag.
    """
    m2 = F.round(F.col("square_feet") * F.lit(SQFT_TO_M2), 2)
    kept = raw.where((F.col("city") == city) & (F.col("room_type") == room_type)).withColumn(
        "square_meters", F.when((m2 == 0) | (m2 <= MIN_PLAUSIBLE_M2), F.lit(None).cast("double")).otherwise(m2)
    )
    kept = kept.withColumn("neighbourhood", F.col("neighbourhood_cleansed"))
    no_area = kept.groupBy("neighbourhood").agg(F.count("square_meters").alias("__known")).where(
        F.col("__known") == 0
    )
    return kept.join(no_area, kept["neighbourhood"].eqNullSafe(no_area["neighbourhood"]), "left_anti").select(
        *CLEAN_COLUMNS
    )


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table, not stored."""
    return clean_listings(listings(spark, folder))


def listings_clean(spark: SparkSession, folder: str, table: str = "listings_clean") -> DataFrame:
    """Prepare and store the analysis table."""
    return replace_table(clean(spark, folder), table)


CLEAN_SQL = """
WITH k AS (
  SELECT *, neighbourhood_cleansed AS nb,
    CASE WHEN round(square_feet * 0.092903, 2) = 0 OR round(square_feet * 0.092903, 2) <= 20 THEN NULL
         ELSE round(square_feet * 0.092903, 2) END AS square_meters
  FROM listings WHERE city = 'Valmora' AND room_type = 'Entire home/apt')
SELECT listing_id, nb AS neighbourhood, accommodates, bathrooms, bedrooms, beds, price, square_meters,
  guests_included, extra_people, review_scores_rating, latitude, longitude
FROM k WHERE nb IN (SELECT nb FROM k GROUP BY nb HAVING count(square_meters) > 0)
"""


def clean_zipcode(z: F.Column) -> F.Column:
    """Five-digit postcode of the main province, or NULL.

    In order: '', '-' and '28' are NULL; 'X' + newline + 'X' becomes X;
    anything not starting with '28' is NULL; '28dd' becomes '280dd' and
    '280ddd' becomes '28ddd'; everything else stays.
    """
    parts = F.split(z, "\n", -1)
    halves_equal = (F.size(parts) == 2) & (F.element_at(parts, 1) == F.element_at(parts, 2))
    step = F.when(z.isin("", "-", "28"), F.lit(None).cast("string")).when(halves_equal, F.element_at(parts, 1)).otherwise(z)
    step = F.when(step.startswith("28"), step)
    return (
        F.when(step.rlike(r"^28[0-9]{2}\z"), F.concat(F.lit("280"), F.substring(step, 3, 2)))
        .when(step.rlike(r"^280[0-9]{3}\z"), F.concat(F.lit("28"), F.substring(step, 4, 3)))
        .otherwise(step)
    )


def listings_zipcode_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw postcode with its cleaned form and row count."""
    per_code = listings(spark, folder).groupBy("zipcode").agg(F.count(F.lit(1)).alias("rows"))
    return per_code.select("zipcode", clean_zipcode(F.col("zipcode")).alias("zipcode_clean"), "rows")


ZIPCODE_SQL = r"""
WITH z AS (SELECT zipcode, count(*) AS rows FROM listings GROUP BY zipcode),
s1 AS (SELECT zipcode, rows, CASE WHEN zipcode IN ('', '-', '28') THEN NULL
  WHEN len(string_split(zipcode, chr(10))) = 2 AND string_split(zipcode, chr(10))[1] = string_split(zipcode, chr(10))[2]
    THEN string_split(zipcode, chr(10))[1] ELSE zipcode END AS s FROM z),
s2 AS (SELECT zipcode, rows, CASE WHEN starts_with(s, '28') THEN s END AS s FROM s1)
SELECT zipcode, CASE WHEN regexp_full_match(s, '28[0-9]{2}') THEN '280' || substr(s, 3, 2)
  WHEN regexp_full_match(s, '280[0-9]{3}') THEN '28' || substr(s, 4, 3) ELSE s END AS zipcode_clean, rows FROM s2
"""


def null_profile(df: DataFrame) -> DataFrame:
    """Type, missing count and missing percentage of every column, from one aggregation."""
    rows = F.count(F.lit(1)).alias("__rows")
    missing = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)]
    agg = df.agg(rows, *missing)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString().lower()).alias("data_type"),
                    F.col(f"m{i}").alias("missing"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("s")
    return agg.select("__rows", stacked).select(
        "s.column_name",
        "s.data_type",
        "s.missing",
        F.round(F.try_divide(F.col("s.missing") * 100.0, F.col("__rows")), 2).alias("missing_pct"),
    )


def listings_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, missing count and missing percentage of every listings column."""
    return null_profile(listings(spark, folder))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("s")
    ).select("s.column_name", "s.v")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quarts = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"], names=["q25", "q50", "q75"]).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(quarts, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def listings_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric summary of the main listing columns."""
    return describe_columns(listings(spark, folder), DESCRIBE_COLUMNS)


DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM listings"
    for c in DESCRIBE_COLUMNS
)


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct exact values per column, plus one when the column holds a NULL."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append((F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).alias(f"d{i}"))
    agg = df.agg(*aggs)
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("distinct_values"))
                      for i, c in enumerate(columns)])
        ).alias("s")
    ).select("s.*")


def listings_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each categorical listing column, NULL counted once."""
    return distinct_counts(listings(spark, folder), CATEGORICAL_COLUMNS)


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values "
    "FROM listings"
    for c in CATEGORICAL_COLUMNS
)


def listings_amenity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Amenity count of each distinct amenities string (counted once per distinct value)."""
    per_value = listings(spark, folder).groupBy("amenities").agg(F.count(F.lit(1)).alias("rows"))
    return per_value.select("amenities", count_items("amenities", ",").alias("n_amenities"), "rows")


AMENITY_COUNTS_SQL = r"""
SELECT amenities, CASE WHEN amenities IS NULL THEN NULL ELSE
  greatest(1, len(list_filter(string_split(amenities, ','), lambda x: NOT regexp_full_match(x, '\s*'))))::INT END AS n_amenities,
  count(*) AS rows FROM listings GROUP BY amenities
"""


def listings_frequent_neighbourhoods(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The most and least frequent host-entered neighbourhood names."""
    counts = (
        listings(spark, folder)
        .where(F.col("neighbourhood").isNotNull())
        .groupBy("neighbourhood")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    most = top_n(counts, k, [F.col("listings").desc(), F.col("neighbourhood").asc()]).withColumn("direction", F.lit("most"))
    least = top_n(counts, k, [F.col("listings").asc(), F.col("neighbourhood").asc()]).withColumn(
        "direction", F.lit("least")
    )
    return most.unionByName(least).select("direction", "rank", "neighbourhood", "listings")


FREQUENT_NEIGHBOURHOODS_SQL = """
WITH c AS (SELECT neighbourhood, count(*) AS listings FROM listings WHERE neighbourhood IS NOT NULL GROUP BY 1)
SELECT 'most' AS direction, row_number() OVER (ORDER BY listings DESC, neighbourhood)::INT AS rank, neighbourhood, listings
FROM c QUALIFY rank <= 5
UNION ALL
SELECT 'least', row_number() OVER (ORDER BY listings, neighbourhood)::INT AS rank, neighbourhood, listings
FROM c QUALIFY rank <= 5
"""


def listings_property_type_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The most common property type and its count."""
    return mode_with_count(listings(spark, folder), "property_type").withColumnRenamed("count", "listings")


PROPERTY_TYPE_MODE_SQL = """
SELECT property_type, count(*) AS listings FROM listings WHERE property_type IS NOT NULL
GROUP BY 1 ORDER BY listings DESC, property_type LIMIT 1
"""


def listings_area_zero_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of listings stating an area of zero."""
    shares = conditional_share(listings(spark, folder), "square_feet", F.col("square_feet") == 0)
    return shares.select("known", F.col("matching").alias("zero"), "share")


AREA_ZERO_SHARE_SQL = """
SELECT count(square_feet) AS known, count(*) FILTER (WHERE square_feet = 0) AS zero,
  CASE WHEN count(square_feet) = 0 THEN NULL ELSE (count(*) FILTER (WHERE square_feet = 0))::DOUBLE / count(square_feet) END AS share
FROM listings
"""


def listings_top_neighbourhoods_by_price(
    spark: SparkSession, folder: str, k: int = 5, min_listings: int = 100
) -> DataFrame:
    """Highest mean nightly price among neighbourhoods with more than ``min_listings`` priced rows."""
    per = (
        listings(spark, folder)
        .where(F.col("price").isNotNull())
        .groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood"))
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("__mean"))
        .where(F.col("listings") > min_listings)
        .withColumn("mean_price", F.round("__mean", 2))
    )
    top = top_n(per, k, [F.col("mean_price").desc(), F.col("__mean").desc(), F.col("neighbourhood").asc()])
    return top.select("rank", "neighbourhood", "mean_price", "listings")


TOP_NEIGHBOURHOODS_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY round(avg(price), 2) DESC, avg(price) DESC, neighbourhood_cleansed)::INT AS rank,
  neighbourhood_cleansed AS neighbourhood, round(avg(price), 2) AS mean_price, count(*) AS listings
FROM listings WHERE price IS NOT NULL GROUP BY neighbourhood_cleansed HAVING count(*) > 100
QUALIFY rank <= 5
"""


def listings_neighbourhood_profile(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Mean area, mean price and row count of the ``k`` most common neighbourhoods."""
    raw = listings(spark, folder)
    per = raw.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.round(F.avg(F.col("square_feet") * F.lit(SQFT_TO_M2)), 2).alias("mean_square_meters"),
        F.round(F.avg("price"), 2).alias("mean_price"),
    )
    top = per.orderBy(F.col("listings").desc(), F.col("neighbourhood").asc()).limit(k)
    return top.select("neighbourhood", "listings", "mean_square_meters", "mean_price")


NEIGHBOURHOOD_PROFILE_SQL = """
SELECT neighbourhood_cleansed AS neighbourhood, count(*) AS listings,
  round(avg(square_feet * 0.092903), 2) AS mean_square_meters, round(avg(price), 2) AS mean_price
FROM listings GROUP BY 1 ORDER BY listings DESC, neighbourhood LIMIT 5
"""


def histogram(df: DataFrame, value: str, bins: int = 10, by: str | None = None) -> DataFrame:
    """Equal-width bins closed on the right, the minimum in bin 1, empty bins with count 0.

    With ``by``, each of that column's values that has a number gets counts of its own in the same bins.
    """
    keys = [by] if by else []
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("x"))
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = vals.crossJoin(F.broadcast(stats)).select(
        *keys,
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.lit(bins), F.greatest(F.lit(1), F.ceil((F.col("x") - F.col("lo")) / w).cast("int"))))
        .alias("bin"),
        F.lit(1).alias("n"),
    )
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    grid = grid.where((F.col("hi") != F.col("lo")) | (F.col("bin") == 1)).select("bin", F.lit(0).alias("n"))
    if by:
        grid = vals.select(by).distinct().crossJoin(F.broadcast(grid))
    counts = binned.unionByName(grid).groupBy(*keys, "bin").agg(F.sum("n").alias("count"))
    return counts.crossJoin(F.broadcast(stats)).select(
        *keys,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        "count",
    )


def listings_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width price bins with counts."""
    return histogram(listings(spark, folder), "price", 10)


PRICE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(price) AS lo, max(price) AS hi FROM listings WHERE price IS NOT NULL),
b AS (SELECT least(10, greatest(1, ceil((price - lo) / ((hi - lo) / 10.0))))::INT AS bin FROM listings, s
  WHERE price IS NOT NULL),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin)
SELECT g.bin::INT AS bin, lo + (g.bin - 1) * (hi - lo) / 10.0 AS lower, lo + g.bin * (hi - lo) / 10.0 AS upper,
  coalesce(c.count, 0) AS count
FROM range(1, 11) g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, whiskers (furthest values inside 1.5 IQR) and outlier count per group."""
    vals = df.where(F.col(value).isNotNull()).select(F.col(by), F.col(value).cast("double").alias("v"))
    q = exact_quantiles(vals, "v", [0.25, 0.5, 0.75], by=[by], names=["q1", "median", "q3"])
    fences = q.select(
        by, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"),
    )
    per_value = vals.groupBy(F.col(by).alias("__by"), "v").agg(F.count(F.lit(1)).alias("__t"))
    joined = per_value.join(fences, F.col("__by").eqNullSafe(F.col(by)))
    outside = (F.col("v") < F.col("__lo")) | (F.col("v") > F.col("__hi"))
    agg = joined.groupBy(by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("__lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("__hi"), F.col("v"))).alias("whisker_high"),
        F.sum(F.when(outside, F.col("__t")).otherwise(0)).alias("outliers"),
    )
    return agg.select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def listings_price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of price per room type."""
    return box_stats(listings(spark, folder), "price", "room_type")


PRICE_BOX_STATS_SQL = """
WITH q AS (SELECT room_type, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
  quantile_cont(price, 0.75) AS q3 FROM listings WHERE price IS NOT NULL GROUP BY room_type)
SELECT q.room_type, n, q1, median, q3,
  min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM listings l JOIN q ON q.room_type IS NOT DISTINCT FROM l.room_type WHERE price IS NOT NULL
GROUP BY q.room_type, n, q1, median, q3
"""


def listings_price_per_m2_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of the nightly price per square metre in each neighbourhood of the analysis table."""
    priced = clean(spark, folder).select("neighbourhood", (F.col("price") / F.col("square_meters")).alias("per_m2"))
    quartiles = exact_quantiles(priced, "per_m2", [0.25, 0.5, 0.75], by=["neighbourhood"], names=["q1", "median", "q3"])
    return quartiles.withColumnRenamed("n", "listings")


PRICE_PER_M2_SQL = f"""
WITH v AS (SELECT neighbourhood, price / square_meters AS x FROM ({CLEAN_SQL}) WHERE price IS NOT NULL AND square_meters IS NOT NULL)
SELECT neighbourhood, count(*) AS listings, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3 FROM v GROUP BY neighbourhood
"""


def kernel_density(df: DataFrame, value: str, by: str, points: int = 512, resolution: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``points`` equally spaced points.

    Bandwidth 0.9·min(sd, IQR/1.34)·n^(-1/5) (sd alone when IQR is 0); the
    grid runs from min − 3·bw to max + 3·bw.  Values are first pre-binned
    into bins of width bw/``resolution`` (linear binning splits each value
    between its two bin edges), so the kernel sum runs over bins instead of
    rows and each bin only reaches the grid points within 8·bw.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(by), F.col(value).cast("double").alias("x"))
    moments = vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("sd"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.count_distinct("x").alias("distinct"),
    )
    q = exact_quantiles(vals, "x", [0.25, 0.75], by=[by], names=["q1", "q3"]).drop("n")
    iqr = F.col("q3") - F.col("q1")
    scale = F.when(iqr > 0, F.least(F.col("sd"), iqr / 1.34)).otherwise(F.col("sd"))
    params = (
        moments.where(F.col("distinct") >= 2)
        .join(q, by)
        .withColumn("bw", 0.9 * scale * F.pow(F.col("n").cast("double"), -0.2))
        .withColumn("start", F.col("lo") - 3 * F.col("bw"))
        .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("bw")) / F.lit(points - 1))
        .withColumn("h", F.col("bw") / F.lit(resolution))
        .select(by, "n", "bw", "start", "step", "h", "lo")
    )
    pos = (F.col("x") - F.col("lo")) / F.col("h")
    base = F.floor(pos)
    frac = pos - base
    weighted = vals.join(params, by).select(
        by,
        F.explode(
            F.array(
                F.struct(base.cast("bigint").alias("b"), (1 - frac).alias("w")),
                F.struct((base + 1).cast("bigint").alias("b"), frac.alias("w")),
            )
        ).alias("e"),
    )
    bins = weighted.groupBy(by, F.col("e.b").alias("b")).agg(F.sum("e.w").alias("w")).where(F.col("w") > 0)
    centre = F.col("lo") + F.col("b") * F.col("h")
    reach = 8 * F.col("bw")
    j_lo = F.greatest(F.lit(0), F.ceil((centre - reach - F.col("start")) / F.col("step")))
    j_hi = F.least(F.lit(points - 1), F.floor((centre + reach - F.col("start")) / F.col("step")))
    spread = bins.join(params, by).where(j_lo <= j_hi).select(
        by, "bw", "n", "start", "step", centre.alias("c"), "w",
        F.explode(F.sequence(j_lo.cast("int"), j_hi.cast("int"))).alias("j"),
    )
    x = F.col("start") + F.col("j") * F.col("step")
    z = (x - F.col("c")) / F.col("bw")
    contrib = spread.select(by, "j", (F.col("w") * F.exp(-0.5 * z * z)).alias("k"), "bw", "n")
    dens = contrib.groupBy(by, "j").agg(F.sum("k").alias("s"))
    grid = params.select(by, "bw", "n", "start", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    out = grid.join(dens, [by, "j"], "left").select(
        by,
        (F.col("j") + 1).cast("int").alias("point"),
        (F.col("start") + F.col("j") * F.col("step")).alias("x"),
        (F.coalesce("s", F.lit(0.0)) / (F.col("n") * F.col("bw") * F.lit((2 * 3.141592653589793) ** 0.5))).alias(
            "density"
        ),
        "bw",
    )
    return out


def listings_price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of price per room type on 512 points."""
    return kernel_density(listings(spark, folder), "price", "room_type")
