"""Shared table loading and derived columns for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import (
    amenity_flag,
    distance_band,
    haversine_km,
    host_age_years,
    host_type,
    parse_iso_date,
    parse_price,
    price_tier,
)
from rentwise.functions.amenities import AMENITY_WORDS
from rentwise.operators.reports import price_quartiles
from rentwise.sources.tables import read_table

LISTINGS = "listings"
SCORE_LISTINGS = "score_listings"
CLEANED_LISTINGS = "cleaned_listings"


def listings(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS, with_order=with_order)


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_LISTINGS)


def cleaned_listings(spark: SparkSession, data_dir: str, with_order: bool = False) -> DataFrame:
    return read_table(spark, data_dir, CLEANED_LISTINGS, with_order=with_order)


def priced(df: DataFrame) -> DataFrame:
    """The table with its price text replaced by the parsed price."""
    return df.withColumn("price", parse_price("price"))


def with_tier(df: DataFrame, price: str = "price", name: str = "neighbourhood_tier") -> DataFrame:
    """Add the price tier of every row, against the quartiles of all non-null prices (one fit job)."""
    _, q1, q2, q3 = price_quartiles(df, price)
    return df.withColumn(name, price_tier(price, q1, q2, q3))


def with_distance(df: DataFrame) -> DataFrame:
    d = haversine_km("latitude", "longitude")
    return df.withColumn("dist_to_center", d).withColumn("dist_bucket", distance_band(F.col("dist_to_center")))


def with_host_age(df: DataFrame) -> DataFrame:
    return (df.withColumn("host_since_date", parse_iso_date("host_since"))
              .withColumn("host_age_years", host_age_years("host_since"))
              .withColumn("host_type", host_type(F.col("host_age_years"))))


def with_amenity_flags(df: DataFrame, words: dict[str, str] = AMENITY_WORDS) -> DataFrame:
    return df.withColumns({name: amenity_flag("amenities", w) for name, w in words.items()})
