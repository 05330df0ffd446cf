"""One row per listing from tables that hold several scrapes of it, and intake of scrapes as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import parse_iso_date, parse_price
from rentwise.functions._util import strip_outer_space
from rentwise.operators.stats import q
from rentwise.plans.common import LISTINGS, listings
from rentwise.sources.tables import scratch_path, table_path


# ------------------------------------------------------------ latest scrape

def latest_rows(df: DataFrame, key: str = "id", day: str = "last_scraped") -> DataFrame:
    """The row of each key with its latest day, taken whole.

    Days compare as ISO dates; other text ranks below every date, by code point, and
    null below that. Of several rows of the latest day the largest is taken, comparing column
    by column, so that the same rows always give the same one. Rows meet in a
    partial maximum first, so a key with very many rows is one row per task.
    """
    newest = F.max(F.struct(parse_iso_date(q(day)).isNotNull(), q(day), F.struct(*[q(c) for c in df.columns]).alias("row")))
    return df.groupBy(q(key).alias("__key")).agg(newest["row"].alias("row")).select("row.*")


def latest_listing_snapshot_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price and availability of every listing's newest scrape, with its number of scrape days and rows.

    Writes the snapshot, every column of it, as ``listings.parquet`` under
    ``out_dir``, where all other jobs can read it in place of the raw listings.
    """
    out_dir = out_dir or scratch_path(spark, "latest-listings")
    df = listings(spark, data_dir)
    latest_rows(df).write.mode("overwrite").parquet(table_path(out_dir, LISTINGS))
    days = df.groupBy("id", "last_scraped").agg(F.count(F.lit(1)).alias("rows"))
    seen = days.groupBy(F.col("id").alias("seen_id")).agg(F.count("last_scraped").alias("scrapes"), F.sum("rows").alias("rows"))
    newest = listings(spark, out_dir).select("id", "last_scraped", "price", "availability_365")
    return newest.join(seen, F.col("id").eqNullSafe(F.col("seen_id"))).drop("seen_id")


_DAY = "CASE WHEN regexp_matches(last_scraped, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(last_scraped AS DATE) END"

# Latest day, days and rows of each listing. Which of several rows of the latest day is taken is
# the job's choice, so price and availability aren't stated.
LISTING_DAYS_SQL = f"""
WITH ranked AS (SELECT id, last_scraped, row_number() OVER (PARTITION BY id ORDER BY {_DAY} IS NOT NULL DESC, last_scraped DESC NULLS LAST) AS k
                FROM listings)
SELECT r.id, r.last_scraped, s.scrapes, s.rows
FROM ranked r JOIN (SELECT id, count(DISTINCT last_scraped) AS scrapes, count(*) AS rows FROM listings GROUP BY id) s ON s.id = r.id
WHERE k = 1
"""


# ------------------------------------------------------------ intake of arriving scrapes

def price_status(price: Column) -> Column:
    """'training' for a price that parses, 'no_price' for null or blank text, else 'unreadable_price'."""
    return (F.when(parse_price(price).isNotNull(), "training")
            .when(price.isNull() | (strip_outer_space(price) == ""), "no_price").otherwise("unreadable_price"))


def row_fingerprint(columns: list[str]) -> Column:
    """A 256-bit digest that equal rows share: nulls equal nulls and text compares exactly."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[q(c) for c in columns]), {"ignoreNullFields": "false"}), 256))


def take_in_scrapes(spark: SparkSession, source: str, out_dir: str, *, files_per_batch: int | None = None) -> None:
    """Read the scrape files at ``source`` that arrived since the last call, and sort their rows under ``out_dir``.

    ``rows``: every distinct row once, with its ``status`` (training, no_price,
    unreadable_price) as partition folder and the parsed ``nightly_price``. ``arrivals``: rows received per day
    and batch. Progress is kept in ``out_dir``, so a call after a stop goes on
    where the last one ended and no row counts twice.

    Copies are found however far apart they arrive: the stream's state holds one
    digest of 32 bytes for each distinct row. For very many rows set Spark's RocksDB state store.
    """
    schema = spark.read.parquet(source).schema

    def arriving() -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces its own counts.
        batch.groupBy("last_scraped").agg(F.count(F.lit(1)).alias("received")).write.mode("overwrite").parquet(f"{out_dir}/arrivals/batch={batch_id}")

    counted = (arriving().select("last_scraped").writeStream.foreachBatch(count_batch)
               .option("checkpointLocation", f"{out_dir}/progress/arrivals").trigger(availableNow=True).start())
    counted.awaitTermination()
    distinct = arriving().withColumn("fingerprint", row_fingerprint(schema.names)).dropDuplicates(["fingerprint"])
    sorted_out = (distinct.withColumns({"status": price_status(F.col("price")), "nightly_price": parse_price("price")})
                  .writeStream.format("parquet").partitionBy("status").option("path", f"{out_dir}/rows")
                  .option("checkpointLocation", f"{out_dir}/progress/rows").trigger(availableNow=True).start())
    sorted_out.awaitTermination()


def intake_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per scrape day: rows received, repeats of earlier ones, rows set aside by reason, and training rows."""
    received = spark.read.schema("last_scraped string, received bigint").parquet(f"{out_dir}/arrivals").groupBy("last_scraped").agg(F.sum("received").alias("received"))
    rows = spark.read.parquet(f"{out_dir}/rows").groupBy(F.col("last_scraped").alias("day"))
    kinds = ("no_price", "unreadable_price", "training")
    new = rows.agg(F.count(F.lit(1)).alias("new"), *[F.count_if(F.col("status") == k).alias(k) for k in kinds])
    return (received.join(new, F.col("last_scraped").eqNullSafe(F.col("day")), "left")
            .select("last_scraped", "received", (F.col("received") - F.coalesce("new", F.lit(0))).alias("repeats"), *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds]))


def scrape_intake_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the listings as a stream and report what became of their rows, per scrape day."""
    out_dir = out_dir or scratch_path(spark, "scrape-intake")
    # As a pattern, the path may be a folder of files or a single file.
    take_in_scrapes(spark, table_path(data_dir, LISTINGS) + "*", out_dir)
    return intake_report(spark, out_dir)
