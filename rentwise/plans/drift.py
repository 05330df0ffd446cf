"""How far the listings to score have moved from the training listings, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators.stats import long_format, numeric_columns, string_columns
from rentwise.plans.common import listings, score_listings
from rentwise.sources.scratch import materialize


def _side_counts(train: DataFrame, score: DataFrame, columns: list[str], value_type: str, keys: list) -> DataFrame:
    """Rows of each side per column and distinct value; equal values meet before the shuffle."""
    both = long_format(train, columns, value_type).withColumn("side", F.lit("train")).unionByName(
        long_format(score, columns, value_type).withColumn("side", F.lit("score")))
    return both.groupBy("column_name", *keys).agg(
        F.count_if(F.col("side") == "train").alias("train"), F.count_if(F.col("side") == "score").alias("score"))


def _totals(counts: DataFrame, present) -> DataFrame:
    """Rows and non-null values of each side, per column."""
    part = lambda side: [F.sum(side).alias(f"{side}_rows"), F.sum(F.when(present, F.col(side)).otherwise(0)).alias(f"{side}_n")]
    return counts.groupBy(F.col("column_name").alias("name")).agg(*part("train"), *part("score"))


def _shares(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each value's share of its side's non-null values; ``totals`` has one row per column."""
    return counts.join(F.broadcast(totals), F.col("column_name") == F.col("name")).withColumns(
        {f"{side}_share": F.try_divide(F.col(side), F.col(f"{side}_n")) for side in ("train", "score")})


def numeric_distances(train: DataFrame, score: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column, the largest difference between the two sides' shares of values up to any number.

    Distinct values are range-partitioned; each part starts from the sum of the parts
    before it, so no column has to be sorted in one task.
    """
    counts = _side_counts(train, score, columns, "double", ["value"])
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(counts.repartitionByRange(parts, "column_name", "value").withColumn("part", F.spark_partition_id()), "drift-values")
    totals = _totals(counts, F.col("value").isNotNull())
    shares = _shares(counts.where("value is not null"), totals)
    lead = F.col("train_share") - F.col("score_share")
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = shares.groupBy("column_name", "part").agg(F.sum(lead).alias("lead"))
    starts = sums.select("column_name", "part", F.coalesce(F.sum("lead").over(earlier), F.lit(0.0)).alias("start"))
    within = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    gaps = shares.select("column_name", "part", "value", F.sum(lead).over(within).alias("lead")).join(starts, ["column_name", "part"])
    distance = gaps.groupBy("column_name").agg(F.max(F.abs(F.col("start") + F.col("lead"))).alias("distance"))
    return totals.join(distance, F.col("name") == F.col("column_name"), "left").drop("column_name").withColumn("unseen", F.lit(None).cast("double"))


def text_distances(train: DataFrame, score: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column, half the summed differences of the values' shares, and the share of score values that training lacks.

    Values are counted by a 128-bit fingerprint and their length, so long texts are not shuffled.
    """
    v = F.col("value")
    keys = [F.xxhash64(v).alias("h1"), F.xxhash64(F.lit("second"), v).alias("h2"), F.length(v).alias("size")]
    counts = materialize(_side_counts(train, score, columns, "string", keys), "drift-texts")
    totals = _totals(counts, F.col("size").isNotNull())
    shares = _shares(counts.where("size is not null"), totals)
    unseen = F.sum(F.when(F.col("train") == 0, F.col("score_share")).otherwise(0.0))
    found = shares.groupBy("column_name").agg((F.sum(F.abs(F.col("train_share") - F.col("score_share"))) / 2).alias("distance"), unseen.alias("unseen"))
    return totals.join(found, F.col("name") == F.col("column_name"), "left").drop("column_name")


def drift_report(train: DataFrame, score: DataFrame, key: str = "id") -> DataFrame:
    """One row for each column that both tables have, but for ``key``: shares of nulls, distance and unseen values."""
    shared = set(score.columns) - {key}
    numeric = [c for c in numeric_columns(train) if c in shared]
    text = [c for c in string_columns(train) if c in shared]
    kinds = [(numeric_distances, numeric, "numeric"), (text_distances, text, "text")]
    reports = [measure(train, score, columns).withColumn("kind", F.lit(kind)) for measure, columns, kind in kinds if columns]
    both = (F.col("train_n") > 0) & (F.col("score_n") > 0)
    nulls = lambda side: F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_n"), F.col(f"{side}_rows")).alias(f"{side}_nulls")
    every = reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])
    # Sums of shares can end a rounding error above one.
    bounded = lambda c: F.when(both & F.col(c).isNotNull(), F.least(F.col(c), F.lit(1.0))).alias(c)
    return every.select(F.col("name").alias("column_name"), "kind", nulls("train"), nulls("score"), bounded("distance"), bounded("unseen"))


def score_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the listings to score still look like the training listings."""
    return drift_report(listings(spark, data_dir), score_listings(spark, data_dir))
