"""CSV export and import of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.plans.common import listings
from rentwise.sources.csv import NA_TOKENS, InferredColumn, as_inferred, infer_types, read_csv, write_csv
from rentwise.sources.scratch import materialize
from rentwise.sources.tables import scratch_path

ROUNDTRIP_COLUMNS = ["id", "name", "description", "price", "amenities", "latitude", "host_since"]


def _check_rows(back: DataFrame, source: DataFrame) -> None:
    """An error if the table read back has more or fewer rows than its source."""
    found, wanted = back.count(), source.count()
    if found != wanted:
        raise ValueError(f"{found} rows were read back, but {wanted} written")


def listing_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the raw listings as headed CSV and read them back with the listings schema.

    Text keeps quotes, commas, newlines and outer spaces byte for byte; cells
    equal to an NA token (the empty cell included) read back as null. It is an
    error if rows get lost or split.
    """
    path = path or scratch_path(spark, "listings-csv")
    df = listings(spark, data_dir)
    write_csv(df, path)
    back = materialize(read_csv(spark, path, schema=df.schema), "listings-back")
    _check_rows(back, df)
    return back.select(*ROUNDTRIP_COLUMNS)


def import_csv(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, list[InferredColumn]]:
    """Read a headed CSV file without a schema and write it as a typed Parquet table; also returns what was inferred."""
    raw = read_csv(spark, path)
    columns = infer_types(raw)
    return materialize(as_inferred(raw, columns), "typed", out), columns


def import_listings_csv(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, list[InferredColumn]]:
    """Write the listings as CSV under ``out_dir`` and import that file with inferred types."""
    source = listings(spark, data_dir)
    write_csv(source, f"{out_dir}/csv")
    typed, columns = import_csv(spark, f"{out_dir}/csv", f"{out_dir}/typed")
    _check_rows(typed, source)
    return typed, columns


def inferred_csv_import_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kind and number of values of each column of the listings' CSV file, inferred from its cells; writes the typed table."""
    _, columns = import_listings_csv(spark, data_dir, out_dir or scratch_path(spark, "csv-import"))
    return spark.createDataFrame([c[:4] for c in columns], "column_name string, position int, kind string, non_null bigint")


def _na_to_null(column: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN {column} IN ({tokens}) THEN NULL ELSE {column} END AS {column}"


LISTING_CSV_ROUNDTRIP_SQL = f"""
SELECT id, {_na_to_null('name')}, {_na_to_null('description')}, {_na_to_null('price')},
       {_na_to_null('amenities')}, latitude, {_na_to_null('host_since')}
FROM listings
"""
