"""Price analyses of the raw listings: tiers, distance, amenities and host age.

Every listings row counts, copies and re-scrapes included; prices are parsed
from text and reports use the non-null prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions.amenities import AMENITY_WORDS
from rentwise.functions.dates import NEW_HOST, VETERAN_HOST
from rentwise.functions.geo import band_order
from rentwise.functions.tiers import TIER_LABELS, tier_order
from rentwise.operators import reports
from rentwise.operators.stats import grouped_quantiles
from rentwise.plans.common import (
    listings,
    priced,
    with_amenity_flags,
    with_distance,
    with_host_age,
    with_tier,
)
from rentwise.plans.sqlparts import (
    BAND_LABELS,
    DISTANCE,
    HOST_AGE,
    HOST_TYPE,
    PRICE,
    PRICED_WITH_QUARTILES,
    TIER_LABELS as TIER_LABELS_SQL,
    band,
)
from rentwise.sources.tables import FILE_ORDER, scratch_path


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact interpolated quartiles of the parsed nightly prices (the tier cut points)."""
    df = priced(listings(spark, data_dir))
    n, q1, q2, q3 = reports.price_quartiles(df)
    return spark.createDataFrame([(n, q1, q2, q3)], "n bigint, q1 double, q2 double, q3 double")


def approximate_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles for very large tables: one pass, fixed memory, rank error under 1%."""
    return reports.approximate_quartiles(priced(listings(spark, data_dir)))


def tier_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and count of price per price tier, from top to budget; all four tiers present."""
    stats = reports.price_stats_by_tier(priced(listings(spark, data_dir)))
    return (reports.ordered_by_labels(spark, stats, "tier", tier_order(), "tier_order")
            .select("tier", "tier_order", "mean_price", "median_price", "count"))


def tier_neighbourhood_members(spark: SparkSession, data_dir: str, first: int = 5) -> DataFrame:
    """Per tier: number of distinct neighbourhoods and the first ``first`` met in file row order.

    The first position of each (tier, neighbourhood) comes from a grouped min
    over the file order; a ranked window keeps the first few per tier and
    Spark applies that limit before the shuffle.
    """
    df = with_tier(priced(listings(spark, data_dir, with_order=True)), name="tier")
    pairs = (df.where(F.col("neighbourhood_cleansed").isNotNull())
             .groupBy("tier", "neighbourhood_cleansed").agg(F.min(FILE_ORDER).alias("seen")))
    counts = pairs.groupBy("tier").agg(F.count(F.lit(1)).alias("neighbourhoods"))
    rn = F.row_number().over(Window.partitionBy("tier").orderBy("seen", "neighbourhood_cleansed"))
    firsts = (pairs.withColumn("rn", rn).where(F.col("rn") <= first)
              .groupBy("tier").agg(F.sort_array(F.collect_list(F.struct("rn", "neighbourhood_cleansed"))).alias("s")))
    labels = spark.createDataFrame(tier_order(), "tier string, tier_order int")
    out = F.broadcast(labels).join(counts, "tier", "left").join(firsts, "tier", "left")
    return out.orderBy("tier_order").select(
        "tier", F.coalesce("neighbourhoods", F.lit(0)).cast("bigint").alias("neighbourhoods"),
        F.coalesce(F.transform("s", lambda x: x["neighbourhood_cleansed"]),
                   F.array().cast("array<string>")).alias("first_five"))


def distance_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and count of price per distance band from the centre; all five bands present."""
    df = with_distance(priced(listings(spark, data_dir)))
    stats = reports.price_stats_by(df, "dist_bucket")
    return (reports.ordered_by_labels(spark, stats, "dist_bucket", band_order(), "band_order")
            .select("dist_bucket", "band_order", "mean_price", "median_price", "count"))


def host_type_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, count and sample standard deviation of price for veteran and new hosts."""
    df = with_host_age(priced(listings(spark, data_dir)))
    return reports.price_stats_by(df, "host_type", std=True).select(
        "host_type", "mean_price", "median_price", "count", "std_price")


def _amenity_flag_cols() -> dict:
    from rentwise.functions import amenity_flag

    return {w: amenity_flag("amenities", w) for w in AMENITY_WORDS.values()}


def amenity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of all listings rows, priced or not, offering each amenity."""
    return reports.flag_prevalence(listings(spark, data_dir), _amenity_flag_cols())


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price with and without each amenity and the premium in percent of the price without."""
    return reports.flag_means(priced(listings(spark, data_dir)), _amenity_flag_cols())


def group_price_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top / budget tier mean price, 0-2km / 10-20km band mean, and the veteran host premium in percent."""
    df = with_host_age(with_distance(with_tier(priced(listings(spark, data_dir)), name="tier")))
    p = F.col("price")
    top, _, _, budget = TIER_LABELS
    m = df.agg(F.avg(F.when(F.col("tier") == top, p)).alias("top"),
               F.avg(F.when(F.col("tier") == budget, p)).alias("budget"),
               F.avg(F.when(F.col("dist_bucket") == "0-2km", p)).alias("near"),
               F.avg(F.when(F.col("dist_bucket") == "10-20km", p)).alias("far"),
               F.avg(F.when(F.col("host_type") == VETERAN_HOST, p)).alias("veteran"),
               F.avg(F.when(F.col("host_type") == NEW_HOST, p)).alias("new"))

    def ratio(a, b):
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    structs = [F.struct(F.lit("tier").alias("contrast"), ratio("top", "budget").alias("value")),
               F.struct(F.lit("distance").alias("contrast"), ratio("near", "far").alias("value")),
               F.struct(F.lit("host").alias("contrast"), ((ratio("veteran", "new") - 1) * 100).alias("value"))]
    return m.select(F.inline(F.array(*structs)))


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of price with distance to the centre and with host age."""
    df = with_host_age(with_distance(priced(listings(spark, data_dir))))
    return reports.correlations(df, ["dist_to_center", "host_age_years"])


def price_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of price on distance to the centre; slope is the price change per km."""
    df = with_distance(priced(listings(spark, data_dir)))
    return reports.linear_fit(df, "dist_to_center").select("n", "slope", "intercept")


def price_distance_trend_line(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """The fitted price-on-distance line at ``points`` evenly spaced distances from min to max."""
    df = with_distance(priced(listings(spark, data_dir)))
    return reports.trend_points(reports.linear_fit(df, "dist_to_center"), points)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of price by tier, by washer flag and by host type."""
    df = with_host_age(with_amenity_flags(with_tier(priced(listings(spark, data_dir)), name="tier")))
    df = df.select("price", "tier", "has_washer", "host_type")
    return reports.box_stats_by(df, [("tier", F.col("tier")), ("washer", F.col("has_washer")),
                                     ("host_type", F.col("host_type"))])


def neighbourhood_median_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods by median price, highest first; ties by name, neighbourhoods with no price last."""
    df = priced(listings(spark, data_dir))
    named = df.where(F.col("neighbourhood_cleansed").isNotNull())
    medians = grouped_quantiles(named, ["neighbourhood_cleansed"], "price", [0.5])
    stats = (named.select("neighbourhood_cleansed").distinct()
             .join(medians, "neighbourhood_cleansed", "left")
             .select("neighbourhood_cleansed", F.col("qs")[0].alias("median_price")))
    w = Window.orderBy(F.col("median_price").desc_nulls_last(), F.col("neighbourhood_cleansed"))
    return stats.select("neighbourhood_cleansed", "median_price", F.row_number().over(w).cast("int").alias("rank"))


def host_age_distribution(spark: SparkSession, data_dir: str, first: int = 10) -> DataFrame:
    """Listing rows for each of the ``first`` smallest host ages in calendar years."""
    df = with_host_age(listings(spark, data_dir))
    return (df.where(F.col("host_age_years").isNotNull()).groupBy("host_age_years")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("host_age_years").limit(first))


# ------------------------------------------------------------ enriched table

FEATURE_COLUMNS = ["id", "last_scraped", "price", "neighbourhood_tier", "dist_to_center", "has_washer",
                   "has_dryer", "host_age_years", "host_type"]


def enrich(df: DataFrame, tiers: bool = True) -> DataFrame:
    """Listings with parsed price, distance, all amenity flags, host age and type, and the price tier if ``tiers``."""
    df = priced(df)
    return with_host_age(with_amenity_flags(with_distance(with_tier(df) if tiers else df)))


def feature_engineering_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add tier, distance, washer and dryer flags, host age and host type to every listing.

    Writes under ``out_dir``, as Parquet:

    * ``enriched``: every listings column with every derived column, the one
      full-width write of the job;
    * ``tier``, ``distance``, ``amenities``, ``host_age``: one table per
      analysis, holding the row key (``_file_order``: file and row index of the
      stored row, plus ``id`` and ``last_scraped``) and only that analysis's
      inputs and outputs. They are projections of ``enriched`` read back with
      column pruning, so the raw columns are written once rather than once per
      analysis; join on ``_file_order`` to put them back beside any column.

    Returns the contract view of the enriched table: key, price and the six
    model features, one row per listings row.
    """
    out_dir = out_dir or scratch_path(spark, "feature-engineering")
    raw = listings(spark, data_dir, with_order=True)
    enrich(raw).write.mode("overwrite").parquet(f"{out_dir}/enriched")
    full = spark.read.parquet(f"{out_dir}/enriched")
    key = [FILE_ORDER, "id", "last_scraped"]
    per_analysis = {
        "tier": ["price", "neighbourhood_tier"],
        "distance": ["latitude", "longitude", "dist_to_center", "dist_bucket"],
        "amenities": ["amenities", *AMENITY_WORDS],
        "host_age": ["host_since", "host_since_date", "host_age_years", "host_type"],
    }
    for name, cols in per_analysis.items():
        full.select(*key, *cols).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return full.select(*FEATURE_COLUMNS)


# ------------------------------------------------------------ SQL statements of the reports

PRICE_QUARTILES_SQL = f"""
WITH p AS (SELECT {PRICE} AS price FROM listings)
SELECT CAST(count(price) AS BIGINT) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS q2,
       quantile_cont(price, 0.75) AS q3 FROM p
"""

TIER_PRICE_STATS_SQL = f"""
WITH {PRICED_WITH_QUARTILES},
s AS (SELECT tier, avg(price_num) AS mean_price, median(price_num) AS median_price,
             CAST(count(price_num) AS BIGINT) AS count FROM t GROUP BY tier)
SELECT lab.tier, CAST(lab.tier_order AS INTEGER) AS tier_order, s.mean_price, s.median_price,
       CAST(coalesce(s.count, 0) AS BIGINT) AS count
FROM {TIER_LABELS_SQL} LEFT JOIN s ON s.tier = lab.tier
"""

DISTANCE_PRICE_STATS_SQL = f"""
WITH d AS (SELECT {PRICE} AS price, {band(DISTANCE)} AS dist_bucket FROM listings),
s AS (SELECT dist_bucket, avg(price) AS mean_price, median(price) AS median_price,
             CAST(count(price) AS BIGINT) AS count FROM d WHERE dist_bucket IS NOT NULL GROUP BY dist_bucket)
SELECT lab.dist_bucket, CAST(lab.band_order AS INTEGER) AS band_order, s.mean_price, s.median_price,
       CAST(coalesce(s.count, 0) AS BIGINT) AS count
FROM {BAND_LABELS} LEFT JOIN s ON s.dist_bucket = lab.dist_bucket
"""

HOST_TYPE_PRICE_STATS_SQL = f"""
WITH h AS (SELECT {PRICE} AS price, {HOST_TYPE} AS host_type FROM listings)
SELECT host_type, avg(price) AS mean_price, median(price) AS median_price, CAST(count(price) AS BIGINT) AS count,
       stddev_samp(price) AS std_price
FROM h GROUP BY host_type
"""

AMENITY_WORDS_SQL = "(VALUES ('Washer'), ('Dryer'), ('Wifi'), ('Kitchen'), ('Heating'), ('Air conditioning')) AS w(amenity)"

AMENITY_PREVALENCE_SQL = f"""
SELECT w.amenity, 100.0 * sum(CASE WHEN strpos(l.amenities, w.amenity) > 0 THEN 1 ELSE 0 END) / count(*) AS percent
FROM listings l, {AMENITY_WORDS_SQL}
GROUP BY w.amenity
"""

AMENITY_PRICE_PREMIUM_SQL = f"""
WITH f AS (SELECT w.amenity, {PRICE} AS price,
                  CASE WHEN strpos(l.amenities, w.amenity) > 0 THEN 1 ELSE 0 END AS flag
           FROM listings l, {AMENITY_WORDS_SQL}),
m AS (SELECT amenity, avg(CASE WHEN flag = 1 THEN price END) AS mean_with,
             avg(CASE WHEN flag = 0 THEN price END) AS mean_without FROM f GROUP BY amenity)
SELECT amenity, mean_with, mean_without,
       CASE WHEN mean_without <> 0 THEN (mean_with - mean_without) / mean_without * 100 END AS premium
FROM m
"""

GROUP_PRICE_CONTRASTS_SQL = f"""
WITH {PRICED_WITH_QUARTILES},
g AS (SELECT avg(CASE WHEN tier = '顶级' THEN price_num END) AS top,
             avg(CASE WHEN tier = '廉价' THEN price_num END) AS budget,
             avg(CASE WHEN {band(DISTANCE)} = '0-2km' THEN price_num END) AS near,
             avg(CASE WHEN {band(DISTANCE)} = '10-20km' THEN price_num END) AS far,
             avg(CASE WHEN {HOST_TYPE} = '老房东' THEN price_num END) AS veteran,
             avg(CASE WHEN {HOST_TYPE} = '新房东' THEN price_num END) AS new FROM t)
SELECT 'tier' AS contrast, CASE WHEN budget <> 0 THEN top / budget END AS value FROM g
UNION ALL SELECT 'distance', CASE WHEN far <> 0 THEN near / far END FROM g
UNION ALL SELECT 'host', CASE WHEN new <> 0 THEN (veteran / new - 1) * 100 END FROM g
"""

PRICE_CORRELATIONS_SQL = f"""
WITH d AS (SELECT {PRICE} AS price, {DISTANCE} AS dist, CAST({HOST_AGE} AS DOUBLE) AS age FROM listings)
SELECT 'dist_to_center' AS variable, CAST(regr_count(price, dist) AS BIGINT) AS n,
       CASE WHEN regr_count(price, dist) >= 2 AND regr_sxx(price, dist) > 0 AND regr_syy(price, dist) > 0
            THEN regr_sxy(price, dist) / sqrt(regr_sxx(price, dist) * regr_syy(price, dist)) END AS r FROM d
UNION ALL
SELECT 'host_age_years', CAST(regr_count(price, age) AS BIGINT),
       CASE WHEN regr_count(price, age) >= 2 AND regr_sxx(price, age) > 0 AND regr_syy(price, age) > 0
            THEN regr_sxy(price, age) / sqrt(regr_sxx(price, age) * regr_syy(price, age)) END FROM d
"""

PRICE_DISTANCE_TREND_SQL = f"""
WITH d AS (SELECT {PRICE} AS price, {DISTANCE} AS dist FROM listings)
SELECT CAST(regr_count(price, dist) AS BIGINT) AS n,
       CASE WHEN regr_count(price, dist) >= 2 AND regr_sxx(price, dist) > 0 THEN regr_slope(price, dist) END AS slope,
       CASE WHEN regr_count(price, dist) >= 2 AND regr_sxx(price, dist) > 0 THEN regr_intercept(price, dist) END
           AS intercept
FROM d
"""

NEIGHBOURHOOD_MEDIAN_RANKING_SQL = f"""
WITH m AS (SELECT neighbourhood_cleansed, median({PRICE}) AS median_price FROM listings
           WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed)
SELECT neighbourhood_cleansed, median_price,
       CAST(row_number() OVER (ORDER BY median_price DESC NULLS LAST, neighbourhood_cleansed) AS INTEGER) AS rank
FROM m
"""

HOST_AGE_DISTRIBUTION_SQL = f"""
SELECT {HOST_AGE} AS host_age_years, CAST(count(*) AS BIGINT) AS rows FROM listings
WHERE {HOST_AGE} IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 10
"""

PRICE_BOX_STATS_SQL = f"""
WITH {PRICED_WITH_QUARTILES},
grouped AS (
    SELECT 'tier' AS grouping, tier AS grp, price_num AS x FROM t
    UNION ALL SELECT 'washer', CASE WHEN contains(amenities, 'Washer') THEN '1' ELSE '0' END, price_num FROM t
    UNION ALL SELECT 'host_type', {HOST_TYPE}, price_num FROM t
),
priced_groups AS (SELECT * FROM grouped WHERE x IS NOT NULL),
quartiles AS (SELECT grouping, grp, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                     quantile_cont(x, 0.75) AS q3 FROM priced_groups GROUP BY grouping, grp),
whiskers AS (SELECT q.grouping, q.grp, q1, median, q3,
                    min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
                    max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
             FROM quartiles q JOIN priced_groups g ON g.grouping = q.grouping AND g.grp = q.grp
             GROUP BY q.grouping, q.grp, q1, median, q3)
SELECT w.grouping, w.grp AS "group", q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (WHERE x < whisker_low OR x > whisker_high) AS outliers
FROM whiskers w JOIN priced_groups g ON g.grouping = w.grouping AND g.grp = w.grp
GROUP BY w.grouping, w.grp, q1, median, q3, whisker_low, whisker_high
"""

PRICE_DISTANCE_TREND_LINE_SQL = f"""
WITH d AS (SELECT {PRICE} AS price, {DISTANCE} AS dist FROM listings),
fit AS (SELECT regr_slope(price, dist) AS slope, regr_intercept(price, dist) AS intercept,
               min(dist) FILTER (WHERE price IS NOT NULL) AS lo, max(dist) FILTER (WHERE price IS NOT NULL) AS hi
        FROM d WHERE dist IS NOT NULL),
points AS (SELECT range AS i, lo + range * (hi - lo) / 99 AS distance, slope, intercept FROM fit, range(0, 100))
SELECT CAST(i AS INTEGER) AS point, distance, intercept + slope * distance AS predicted FROM points
"""

FEATURE_ENGINEERING_JOB_SQL = f"""
WITH {PRICED_WITH_QUARTILES}
SELECT id, last_scraped, price_num AS price, tier AS neighbourhood_tier, {DISTANCE} AS dist_to_center,
       CASE WHEN strpos(amenities, 'Washer') > 0 THEN 1 ELSE 0 END AS has_washer,
       CASE WHEN strpos(amenities, 'Dryer') > 0 THEN 1 ELSE 0 END AS has_dryer,
       {HOST_AGE} AS host_age_years, {HOST_TYPE} AS host_type
FROM t
"""
