"""Profiles of the raw and the cleaned listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import parse_price
from rentwise.operators import profiling
from rentwise.operators.stats import numeric_columns, string_columns
from rentwise.plans.common import cleaned_listings, listings, with_host_age
from rentwise.plans.sqlparts import HOST_TYPE, NUMERIC_TYPES, PRICE, TEXT_TYPES, columns_of, numeric_values, skew, values_of


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the raw listings and, per column, its type and non-null count."""
    return profiling.schema_profile(listings(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per raw listings column that has any null."""
    return profiling.missing_report(listings(spark, data_dir))


def all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings columns in which every row is null."""
    return profiling.all_null_columns(listings(spark, data_dir))


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the raw listings with their 1-based position among them (schema only)."""
    cols = numeric_columns(listings(spark, data_dir))
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "column_name string, position int")


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column of the cleaned file."""
    return profiling.numeric_describe(cleaned_listings(spark, data_dir))


def text_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its rows for each text column of the raw listings."""
    return profiling.text_describe(listings(spark, data_dir))


def _raw_numeric_with_price(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    df = listings(spark, data_dir)
    cols = numeric_columns(df, exclude=["id"])
    return df.select(*cols, parse_price("price").alias("price")), cols + ["price"]


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-adjusted skewness of each raw numeric column (price parsed and added), ranked."""
    df, cols = _raw_numeric_with_price(spark, data_dir)
    return profiling.skew_profile(df, cols)


def top_skewed_columns(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most skewed raw numeric columns (price not included), rank 1 the largest."""
    df = listings(spark, data_dir)
    cols = numeric_columns(df, exclude=["id"])
    ranked = profiling.skew_profile(df, cols).where(F.col("skew").isNotNull())
    return ranked.where(F.col("rank") <= top).select("rank", "column_name", "skew")


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Forty equal-width bins with counts per numeric column of the cleaned file (id excluded)."""
    df = cleaned_listings(spark, data_dir)
    return profiling.histograms(df, numeric_columns(df, exclude=["id"]), bins)


def detect_categorical_columns(spark: SparkSession, data_dir: str, max_unique: int = 100) -> DataFrame:
    """Text columns of the cleaned file with fewer than ``max_unique`` distinct non-null values."""
    found = profiling.detect_categoricals(cleaned_listings(spark, data_dir), max_unique)
    return spark.createDataFrame(list(found.items()), "column_name string, distinct_values bigint")


def approximate_category_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct estimates per raw text column, flagging plainly wide columns."""
    df = listings(spark, data_dir)
    return profiling.approximate_distinct(df, string_columns(df))


def room_type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of listings by room type (nulls left out)."""
    return profiling.value_counts(listings(spark, data_dir), "room_type")


def host_type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of listings by veteran and new hosts; a host counts once per row."""
    return profiling.value_counts(with_host_age(listings(spark, data_dir)), "host_type")


HOST_TYPE_VALUE_COUNTS_SQL = f"""
SELECT {HOST_TYPE} AS host_type, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM listings GROUP BY 1
"""

ROOM_TYPE_VALUE_COUNTS_SQL = """
SELECT room_type, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM listings WHERE room_type IS NOT NULL GROUP BY room_type
"""

# Rows and non-null values of every column of listings, in table order.
_LISTINGS_FILLED = f"""
cols AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns WHERE table_name = 'listings'),
n AS (SELECT count(*) AS total FROM listings),
filled AS (SELECT column_name, count(*) AS present FROM ({values_of('listings')}) GROUP BY column_name),
per_column AS (SELECT cols.*, total, coalesce(present, 0) AS present
               FROM cols CROSS JOIN n LEFT JOIN filled ON filled.column_name = cols.column_name)
"""

SCHEMA_PROFILE_SQL = f"""
WITH {_LISTINGS_FILLED}
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
                      WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type,
       present AS non_null, total AS table_rows
FROM per_column
"""

MISSING_VALUE_REPORT_SQL = f"""
WITH {_LISTINGS_FILLED}
SELECT column_name, total - present AS nulls, (total - present) / total AS share
FROM per_column WHERE present < total
"""

ALL_NULL_COLUMNS_SQL = f"""
WITH {_LISTINGS_FILLED}
SELECT column_name FROM per_column WHERE present = 0
"""

SELECT_NUMERIC_COLUMNS_SQL = f"""
SELECT column_name, CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position
FROM ({columns_of('listings', NUMERIC_TYPES)})
"""

NUMERIC_DESCRIBE_SQL = f"""
WITH cols AS ({columns_of('cleaned_listings', NUMERIC_TYPES)}),
vals AS ({numeric_values('cleaned_listings')})
SELECT cols.column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM cols LEFT JOIN vals ON vals.column_name = cols.column_name
GROUP BY cols.column_name
"""

TEXT_DESCRIBE_SQL = f"""
WITH cols AS ({columns_of('listings', TEXT_TYPES)}),
counts AS (SELECT column_name, v, count(*) AS k FROM ({values_of('listings')}) GROUP BY column_name, v),
ranked AS (SELECT column_name, v, k, row_number() OVER (PARTITION BY column_name ORDER BY k DESC, v) AS r
           FROM counts),
sizes AS (SELECT column_name, sum(k) AS count, count(*) AS uniq FROM counts GROUP BY column_name)
SELECT cols.column_name, CAST(coalesce(sizes.count, 0) AS BIGINT) AS count, coalesce(sizes.uniq, 0) AS unique,
       ranked.v AS top, ranked.k AS freq
FROM cols LEFT JOIN sizes ON sizes.column_name = cols.column_name
LEFT JOIN ranked ON ranked.column_name = cols.column_name AND ranked.r = 1
"""

# Skew of every numeric column of listings except id, and of the parsed price.
_LISTINGS_SKEWS = f"""
vals AS ({numeric_values('listings', ('id',))}),
cols AS ({columns_of('listings', NUMERIC_TYPES, ('id',))}),
column_skews AS (SELECT cols.column_name, {skew('x')} AS skew
                 FROM cols LEFT JOIN vals ON vals.column_name = cols.column_name GROUP BY cols.column_name)
"""

SKEW_PROFILE_SQL = f"""
WITH {_LISTINGS_SKEWS},
all_skews AS (SELECT * FROM column_skews
              UNION ALL SELECT 'price', {skew('x')} FROM (SELECT {PRICE} AS x FROM listings))
SELECT column_name, skew, CAST(row_number() OVER (ORDER BY skew DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM all_skews
"""

TOP_SKEWED_COLUMNS_SQL = f"""
WITH {_LISTINGS_SKEWS},
ranked AS (SELECT CAST(row_number() OVER (ORDER BY skew DESC, column_name) AS INTEGER) AS rank, column_name, skew
           FROM column_skews WHERE skew IS NOT NULL)
SELECT rank, column_name, skew FROM ranked WHERE rank <= 5
"""

NUMERIC_HISTOGRAMS_SQL = f"""
WITH vals AS ({numeric_values('cleaned_listings', ('id',))}),
extent AS (SELECT column_name, min(x) AS mn, max(x) AS mx FROM vals GROUP BY column_name),
ranges AS (SELECT column_name, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                  CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM extent),
widths AS (SELECT *, (hi - lo) / 40 AS w FROM ranges),
raw AS (SELECT vals.column_name, x, lo, w, CAST(floor((x - lo) / w) AS BIGINT) AS b
        FROM vals JOIN widths ON widths.column_name = vals.column_name),
binned AS (SELECT column_name,
                  least(greatest(CASE WHEN x < lo + b * w THEN b - 1 WHEN x >= lo + (b + 1) * w THEN b + 1 ELSE b END,
                                 0), 39) + 1 AS bin
           FROM raw),
counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY column_name, bin),
grid AS (SELECT column_name, lo, hi, w, range AS bin FROM widths, range(1, 41))
SELECT grid.column_name, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * w AS lo,
       CASE WHEN grid.bin = 40 THEN hi ELSE lo + grid.bin * w END AS hi, coalesce(n, 0) AS count
FROM grid LEFT JOIN counts ON counts.column_name = grid.column_name AND counts.bin = grid.bin
"""

DETECT_CATEGORICAL_COLUMNS_SQL = f"""
WITH cols AS ({columns_of('cleaned_listings', TEXT_TYPES)}),
k AS (SELECT column_name, count(DISTINCT v) AS k FROM ({values_of('cleaned_listings')}) GROUP BY column_name)
SELECT cols.column_name, coalesce(k.k, 0) AS distinct_values
FROM cols LEFT JOIN k ON k.column_name = cols.column_name
WHERE coalesce(k.k, 0) < 100
"""
