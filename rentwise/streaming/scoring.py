"""Incremental scoring and encoding of newly arriving listing files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentwise.sources.tables import scratch_path


def apply_to_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                    transform: Callable[[DataFrame], DataFrame], sink_dir: str,
                    checkpoint: str | None = None, wait: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read Parquet files from ``source_dir`` as a stream, apply ``transform``, append to ``sink_dir``.

    The query processes every file present now and stops (``availableNow``);
    run it again, with the same checkpoint, to pick up files that arrived since.
    ``transform`` must be a row-wise projection such as a fitted encoder's or a
    price model's; aggregations would need a watermark and are not supported here.
    """
    checkpoint = checkpoint or scratch_path(spark, "stream-checkpoint")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = transform(reader.parquet(source_dir))
    query = (out.writeStream.format("parquet").outputMode("append")
             .option("path", sink_dir).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def score_stream(spark: SparkSession, source_dir: str, schema: T.StructType, model, sink_dir: str,
                 id_col: str = "id", checkpoint: str | None = None, wait: bool = True) -> StreamingQuery:
    """Price newly arriving listings with a fitted price model (``predict(df, keep)``), keyed by ``id_col``."""
    return apply_to_stream(spark, source_dir, schema, lambda df: model.predict(df, [id_col]), sink_dir,
                           checkpoint, wait)
