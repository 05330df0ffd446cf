"""What comparable listings nearby cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators.nearest import nearest_rows
from rentwise.plans.common import listings, priced, score_listings
from rentwise.plans.sqlparts import PRICE

#: A comparable listing has the same values here.
LIKE = ["room_type", "accommodates"]


def current_prices(df: DataFrame) -> DataFrame:
    """One row per listing: its price, place and kind at the latest scrape with a price; ties go to the lowest values."""
    lowest = F.min(F.struct("price", "latitude", "longitude", *LIKE)).alias("lowest")
    days = priced(df).where("price is not null").groupBy("id", "last_scraped").agg(lowest)
    return days.groupBy("id").agg(F.max_by("lowest", F.coalesce("last_scraped", F.lit(""))).alias("lowest")).select("id", "lowest.*")


def comparable_listings_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The median price of the ``k`` nearest listings of the same kind, for every listing to score."""
    score = score_listings(spark, data_dir).select("id", "latitude", "longitude", *LIKE)
    near = nearest_rows(score, current_prices(listings(spark, data_dir)), LIKE, k)
    found = near.groupBy(F.col("place.id").alias("id")).agg(
        F.count("*").cast("int").alias("comparables"), F.percentile("row.price", F.lit(0.5)).alias("median_price"), F.max("km").alias("farthest_km"))
    return score.select("id").join(found, "id", "left").fillna(0, ["comparables"])


COMPARABLE_LISTINGS_SQL = f"""
WITH p AS (SELECT id, last_scraped, {PRICE} AS price_num, latitude, longitude, room_type, accommodates FROM listings),
c AS (SELECT * FROM p WHERE price_num IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, price_num, latitude, longitude, room_type, accommodates) = 1),
d AS (SELECT s.id, c.price_num,
             6371.0 * 2 * asin(sqrt(pow(sin((radians(c.latitude) - radians(s.latitude)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(c.latitude)) * pow(sin((radians(c.longitude) - radians(s.longitude)) / 2), 2))) AS km,
             c.id AS other
      FROM score_listings s JOIN c ON c.room_type = s.room_type AND c.accommodates = s.accommodates),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, other) <= 10)
SELECT s.id, CAST(count(n.other) AS INTEGER) AS comparables, quantile_cont(n.price_num, 0.5) AS median_price, max(n.km) AS farthest_km
FROM score_listings s LEFT JOIN n ON n.id = s.id GROUP BY s.id
"""
