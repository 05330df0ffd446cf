"""Row-level feature derivations: price text, host dates, distance, amenities, property type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import (
    amenity_flags as amenity_flag_cols,
    distance_band,
    haversine_km,
    host_age_years,
    host_tenure_days,
    host_type,
    parse_amenities,
    parse_price,
    property_prefix,
    property_suffix,
)
from rentwise.plans.common import listings, score_listings
from rentwise.plans.sqlparts import DISTANCE, HOST_AGE, HOST_DATE, HOST_TYPE, PRICE, band


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six 0/1 amenity flags for every listing to score, by case-sensitive substring."""
    return score_listings(spark, data_dir).select("id", *amenity_flag_cols("amenities"))


def parse_amenity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing to score and distinct amenity name parsed from its amenities text."""
    df = score_listings(spark, data_dir)
    return df.select("id", F.explode(parse_amenities("amenities")).alias("amenity"))


def split_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room-kind prefix and dwelling suffix of every distinct property type (null read as 'nan')."""
    df = listings(spark, data_dir).select("property_type").distinct()
    return df.select("property_type", property_prefix("property_type").alias("prefix"),
                     property_suffix("property_type").alias("suffix"))


def parse_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null price text with its parsed price and the rows carrying it."""
    df = listings(spark, data_dir).where(F.col("price").isNotNull())
    return (df.groupBy(F.col("price").alias("price_text")).agg(F.count(F.lit(1)).alias("rows"))
            .select("price_text", parse_price("price_text").alias("price"), "rows"))


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings rows whose price parses, with the raw text and the parsed price."""
    df = listings(spark, data_dir)
    return (df.select("id", "last_scraped", F.col("price").alias("price_text"), parse_price("price").alias("price"))
            .where(F.col("price").isNotNull()))


def host_tenure_days_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each distinct host start date to the scrape date (null when unparsable)."""
    df = listings(spark, data_dir).where(F.col("host_since").isNotNull()).select("host_since").distinct()
    return df.select("host_since", host_tenure_days("host_since").cast("int").alias("host_tenure_days"))


def host_age_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year host age and veteran / new label per distinct host start date, null included."""
    df = listings(spark, data_dir).select("host_since").distinct()
    age = host_age_years("host_since")
    return df.select("host_since", age.alias("host_age_years"), host_type(age).alias("host_type"))


def distance_to_center_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the centre and its band for every distinct (latitude, longitude)."""
    df = listings(spark, data_dir).select("latitude", "longitude").distinct()
    d = haversine_km("latitude", "longitude")
    return df.select("latitude", "longitude", d.alias("dist_to_center"), distance_band(d).alias("dist_bucket"))


# Base features the boosting model needs besides price.
BASE_FEATURES = ["bedrooms", "bathrooms", "beds", "accommodates", "latitude", "longitude"]


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape day: all rows and rows complete in the base model features and parsed price."""
    df = listings(spark, data_dir)
    complete = parse_price("price").isNotNull()
    for c in BASE_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return df.groupBy("last_scraped").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if(complete).alias("complete_rows"))


# ------------------------------------------------------------ SQL statements of the derivations


PARSE_PRICE_TEXT_SQL = f"""
SELECT price AS price_text, {PRICE} AS price, CAST(count(*) AS BIGINT) AS rows
FROM listings WHERE price IS NOT NULL GROUP BY price
"""

PRICED_LISTINGS_SQL = f"""
SELECT id, last_scraped, price AS price_text, {PRICE} AS price FROM listings WHERE {PRICE} IS NOT NULL
"""

COMPLETE_FEATURE_ROWS_SQL = f"""
SELECT last_scraped, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {PRICE} IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
            AND beds IS NOT NULL AND accommodates IS NOT NULL AND latitude IS NOT NULL
            AND longitude IS NOT NULL) AS BIGINT) AS complete_rows
FROM listings GROUP BY last_scraped
"""

HOST_TENURE_DAYS_SQL = f"""
SELECT host_since, CAST(date_diff('day', {HOST_DATE}, DATE '2025-09-14') AS INTEGER) AS host_tenure_days
FROM (SELECT DISTINCT host_since FROM listings WHERE host_since IS NOT NULL)
"""

HOST_AGE_AND_TYPE_SQL = f"""
SELECT host_since, {HOST_AGE} AS host_age_years, {HOST_TYPE} AS host_type
FROM (SELECT DISTINCT host_since FROM listings)
"""

DISTANCE_TO_CENTER_BAND_SQL = f"""
SELECT latitude, longitude, {DISTANCE} AS dist_to_center, {band(DISTANCE)} AS dist_bucket
FROM (SELECT DISTINCT latitude, longitude FROM listings)
"""

AMENITY_FLAGS_SQL = """
SELECT id,
       CASE WHEN strpos(amenities, 'Washer') > 0 THEN 1 ELSE 0 END AS has_washer,
       CASE WHEN strpos(amenities, 'Dryer') > 0 THEN 1 ELSE 0 END AS has_dryer,
       CASE WHEN strpos(amenities, 'Wifi') > 0 THEN 1 ELSE 0 END AS has_wifi,
       CASE WHEN strpos(amenities, 'Kitchen') > 0 THEN 1 ELSE 0 END AS has_kitchen,
       CASE WHEN strpos(amenities, 'Heating') > 0 THEN 1 ELSE 0 END AS has_heating,
       CASE WHEN strpos(amenities, 'Air conditioning') > 0 THEN 1 ELSE 0 END AS has_air_conditioning
FROM score_listings
"""

SPLIT_PROPERTY_TYPE_SQL = """
WITH d AS (SELECT DISTINCT property_type FROM listings),
t AS (SELECT property_type, coalesce(property_type, 'nan') AS txt FROM d)
SELECT property_type,
       coalesce(nullif(regexp_extract(txt, '^(Entire|Private|Shared|Room)', 1), ''), 'Unknown') AS prefix,
       regexp_replace(regexp_replace(txt, '^(Entire|Private|Shared|Room)\\s*', ''), '\\s+in\\s+.*$', '') AS suffix
FROM t
"""

PARSE_AMENITY_LIST_SQL = """
WITH pieces AS (
  SELECT id, trim(unnest(string_split(
           replace(replace(regexp_replace(amenities, '^[\\[\\]]+|[\\[\\]]+$', '', 'g'), '"', ''), '''', ''),
           ','))) AS amenity
  FROM score_listings WHERE amenities IS NOT NULL)
SELECT DISTINCT id, amenity FROM pieces
"""
