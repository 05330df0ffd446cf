"""Materialising intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentwise.sources.tables import scratch_path


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (under the shared checkpoint folder by default) and read it back.

    Used where a job fits several steps on the same narrow input: later passes
    read the columnar copy instead of recomputing the lineage, and a lost
    executor only costs the re-read of its file splits.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
