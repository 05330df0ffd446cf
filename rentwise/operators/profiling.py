"""Table profiles and reports: schema, describe, skew, histograms, nulls, value counts.

Every report is a small long-format DataFrame (one row per column or per
column and bin). Each is computed with a fixed number of jobs whatever the
number of columns: all columns go into one aggregate, or into one grouped
aggregate over an unpivoted view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.operators.stats import (
    long_format,
    numeric_columns,
    q,
    sample_skew,
    string_columns,
    top_values,
)


def _rows_of_one(agg_row_df: DataFrame, entries: list[tuple]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry.

    ``entries`` holds (column_name, {field: Column over the aggregate row}).
    """
    structs = []
    for name, fields in entries:
        structs.append(F.struct(F.lit(name).alias("column_name"), *[c.alias(k) for k, c in fields.items()]))
    return agg_row_df.select(F.inline(F.array(*structs)))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: 1-based position, Spark type name, non-null count and table rows."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [(f.name, {"position": F.lit(i + 1), "data_type": F.lit(f.dataType.simpleString()),
                         "non_null": F.col(f"c{i}"), "table_rows": F.col("__rows")})
               for i, f in enumerate(fields)]
    return _rows_of_one(agg, entries)


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one null: null count and share of all rows."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(q(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [(f.name, {"nulls": F.col(f"c{i}"), "share": F.try_divide(F.col(f"c{i}"), F.col("__rows"))})
               for i, f in enumerate(fields)]
    return _rows_of_one(agg, entries).where(F.col("nulls") > 0)


def all_null_columns(df: DataFrame) -> DataFrame:
    """Columns, of any type, in which every row is null."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [(f.name, {"non_null": F.col(f"c{i}")}) for i, f in enumerate(fields)]
    return _rows_of_one(agg, entries).where(F.col("non_null") == 0).select("column_name")


def all_null_column_names(df: DataFrame, cols: list[str] | None = None) -> list[str]:
    """Names of the columns (of ``cols``, default all) that hold no value; one job."""
    cols = df.columns if cols is None else cols
    if not cols:
        return []
    row = df.agg(*[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if row[f"c{i}"] == 0]


def numeric_describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    Moments come from one grouped aggregate over the unpivoted columns; the
    quartiles from :func:`column_quantiles`, which never holds a very wide
    column in one task.
    """
    from rentwise.operators.stats import column_quantiles

    cols = numeric_columns(df) if cols is None else cols
    spark = df.sparkSession
    quart = column_quantiles(df, cols, [0.25, 0.5, 0.75])
    qdf = spark.createDataFrame([(c, *[None if x is None else float(x) for x in quart[c]]) for c in cols],
                                "column_name string, p25 double, p50 double, p75 double")
    v = F.col("value")
    moments = long_format(df, cols).groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    return (_column_list(df, cols).join(moments, "column_name", "left").join(qdf, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std",
                    "min", "p25", "p50", "p75", "max"))


def _column_list(df: DataFrame, cols: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "column_name string, position int")


def text_describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, distinct values, most frequent value (ties to the smallest) and its rows per text column."""
    cols = string_columns(df) if cols is None else cols
    stats = top_values(long_format(df, cols, "string"), ["column_name"])
    return (_column_list(df, cols).join(stats, "column_name", "left")
            .select("column_name",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                    "top", F.col("freq").cast("bigint").alias("freq")))


def skew_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, skew, minimum, maximum) for ``cols``: one grouped aggregate over the unpivoted columns.

    A handful of aggregate expressions grouped by column name keeps the job in
    generated code whatever the number of columns. A column with no value has
    null extremes.
    """
    v = F.col("value")
    stats = long_format(df, cols).groupBy("column_name").agg(
        sample_skew(v).alias("skew"), F.min(v).alias("minimum"), F.max(v).alias("maximum"))
    return (_column_list(df, cols).join(stats, "column_name", "left")
            .select("column_name", "skew", "minimum", "maximum"))


def skew_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Sample-adjusted skewness per column with its rank: descending, ties by name, nulls last."""
    cols = numeric_columns(df) if cols is None else cols
    w = Window.orderBy(F.col("skew").desc_nulls_last(), F.col("column_name"))
    return skew_table(df, cols).select("column_name", "skew", F.row_number().over(w).cast("int").alias("rank"))


def histograms(df: DataFrame, cols: list[str] | None = None, bins: int = 40,
               extremes: dict[str, tuple] | None = None) -> DataFrame:
    """Equal-width histogram of each column's non-null values.

    lo and hi are the column's min and max, widened by 0.5 on both sides when
    they are equal. Bin b (1..bins) covers [lo + (b-1)w, lo + bw); the last bin
    also holds hi. Every bin is present; all-null columns have no rows.
    ``extremes`` ({column: (min, max)}, from an aggregate the caller already
    ran over ``df``) saves the pass that finds them.
    """
    cols = numeric_columns(df) if cols is None else cols
    spark = df.sparkSession
    if extremes is None:
        row = df.agg(*[F.min(q(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                     *[F.max(q(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
        extremes = {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}
    ranges = []
    for c in cols:
        lo, hi = extremes[c]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges.append((c, float(lo), float(hi)))
    if not ranges:
        return spark.createDataFrame([], "column_name string, bin int, lo double, hi double, count bigint")
    edges = spark.createDataFrame(ranges, "column_name string, r_lo double, r_hi double")
    live = [c for c, _, _ in ranges]
    w = (F.col("r_hi") - F.col("r_lo")) / bins
    v = F.col("value")
    raw = F.floor((v - F.col("r_lo")) / w).cast("int")
    # Correct floating point at the edges so that bin b is exactly [lo+(b-1)w, lo+bw).
    fixed = (F.when(v < F.col("r_lo") + raw * w, raw - 1)
             .when(v >= F.col("r_lo") + (raw + 1) * w, raw + 1).otherwise(raw))
    binned = (long_format(df, live).where(v.isNotNull())
              .join(F.broadcast(edges), "column_name")
              .select("column_name", (F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = (edges.select("column_name", "r_lo", "r_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    width = (F.col("r_hi") - F.col("r_lo")) / bins
    return (grid.join(binned, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("r_lo") + (F.col("bin") - 1) * width).alias("lo"),
                    F.when(F.col("bin") == bins, F.col("r_hi"))
                    .otherwise(F.col("r_lo") + F.col("bin") * width).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows and share of each non-null value of ``col``."""
    counted = df.where(q(col).isNotNull()).groupBy(q(col).alias(col)).agg(F.count(F.lit(1)).alias("rows"))
    total = df.where(q(col).isNotNull()).count()
    return counted.select(col, "rows", F.try_divide(F.col("rows"), F.lit(total)).alias("share"))


def _sketch_distinct(df: DataFrame, cols: list[str], rsd: float) -> dict[str, int]:
    """HyperLogLog estimate of distinct non-null values per column, as one grouped aggregate.

    The columns are unpivoted and sketched per column name: one sketch
    expression whatever the number of columns, partial sketches merged after a
    shuffle of one small buffer per column and partition.
    """
    if not cols:
        return {}
    long = long_format(df, cols, "string")
    est = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("estimate"))
    found = {r["column_name"]: int(r["estimate"]) for r in est.collect()}
    return {c: found.get(c, 0) for c in cols}


def approximate_distinct(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.01,
                         wide_at: int = 200) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per text column, and a wide flag.

    Sketches have a fixed size, so no values are shuffled. A column whose
    estimate reaches ``wide_at`` cannot be a low-cardinality category.
    """
    cols = string_columns(df) if cols is None else cols
    est = _sketch_distinct(df, cols, rsd)
    return df.sparkSession.createDataFrame(
        [(c, est[c], est[c] >= wide_at) for c in cols], "column_name string, estimate bigint, wide boolean")


def distinct_counts(df: DataFrame, cols: list[str], max_unique: int | None = None,
                    screen_rsd: float = 0.02) -> dict[str, int]:
    """Exact distinct non-null counts of text columns, screening wide columns first.

    With ``max_unique``, columns whose HyperLogLog estimate is far above it are
    skipped (reported as None) without an exact count; the rest are counted
    exactly from per-(column, value) partial aggregates, which stay small for
    low-cardinality columns.
    """
    if not cols:
        return {}
    candidates = list(cols)
    out: dict[str, int | None] = {}
    if max_unique is not None:
        est = _sketch_distinct(df, cols, screen_rsd)
        candidates = []
        for c in cols:
            if est[c] >= 2 * max_unique:
                out[c] = None
            else:
                candidates.append(c)
    if candidates:
        counted = (long_format(df, candidates, "string").where(F.col("value").isNotNull())
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
                   .groupBy("column_name").agg(F.count(F.lit(1)).alias("k")))
        found = {r["column_name"]: r["k"] for r in counted.collect()}
        for c in candidates:
            out[c] = int(found.get(c, 0))
    return out


def detect_categoricals(df: DataFrame, max_unique: int = 100, exclude=()) -> dict[str, int]:
    """Text columns with fewer than ``max_unique`` distinct non-null values, with their counts, in table order."""
    cols = string_columns(df, exclude)
    counts = distinct_counts(df, cols, max_unique=max_unique)
    return {c: counts[c] for c in cols if counts[c] is not None and counts[c] < max_unique}
