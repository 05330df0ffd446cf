"""Parquet table access and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name of the column that records file row order: a struct of the file path and
# the row index inside that file, so that ``min`` over it finds the first row.
FILE_ORDER = "_file_order"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *, with_order: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``.

    With ``with_order`` a ``_file_order`` column is added from the scan's file
    metadata (file path, row index). It orders rows as they are stored,
    whatever the number of partitions or the split sizes, which
    ``monotonically_increasing_id`` does not guarantee.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if with_order:
        df = df.withColumn(
            FILE_ORDER,
            F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
        )
    return df


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    In local mode with no folder configured, a fresh temporary folder is
    created and set; on a cluster the setting is required, because a
    machine-local folder would not be seen by other executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="rentwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for intermediate output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
