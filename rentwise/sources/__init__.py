"""Reading and writing tables: Parquet tables, CSV files and scratch locations."""

from rentwise.sources.csv import NA_TOKENS, read_csv, write_csv
from rentwise.sources.tables import FILE_ORDER, read_table, scratch_path

__all__ = ["FILE_ORDER", "NA_TOKENS", "read_csv", "read_table", "scratch_path", "write_csv"]
