"""Column expressions used across the library.

Every function here returns a ``pyspark.sql.Column`` built from built-in Spark
functions only, so expressions stay inside whole-stage code generation.
"""
from rentwise.functions.dates import host_age_years, host_tenure_days, host_type, parse_iso_date
from rentwise.functions.price import parse_price

__all__ = [
    "host_age_years",
    "host_tenure_days",
    "host_type",
    "parse_iso_date",
    "parse_price",
]
