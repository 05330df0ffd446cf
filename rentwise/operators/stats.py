"""Column statistics shared by the operators.

All statistics for many columns are computed in one aggregate job: the job
count of a fit does not grow with the number of columns. Results that reach
the driver are bounded by the number of columns (or groups), never by rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.sources.scratch import materialize


def q(name: str) -> Column:
    """Column by exact name, safe for names with dots, spaces or slashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Integer and floating point columns in table order (booleans are not numeric)."""
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in ex]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    """Text columns in table order."""
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in ex]


def long_format(df: DataFrame, cols: list[str], value_type: str = "double",
                keep: list[str] | tuple = ()) -> DataFrame:
    """Unpivot ``cols`` into (``keep``..., column_name, value) rows, one per input cell."""
    keep = list(keep)
    narrow = df.select(*[q(k) for k in keep], *[q(c).cast(value_type).alias(c) for c in cols])
    return narrow.unpivot(keep, cols, "column_name", "value")


def sample_skew(c: Column) -> Column:
    """Sample-adjusted skewness g * sqrt(n(n-1)) / (n-2) over non-null values.

    Null below 3 values, 0 for a constant column.
    """
    n = F.count(c).cast("double")
    g = F.skewness(c)
    adjusted = g * F.sqrt(n * (n - 1)) / (n - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.max(c) == F.min(c), F.lit(0.0))
            .otherwise(adjusted))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs; null below 2 pairs or for a constant side."""
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                  F.regr_sxy(y, x) / F.sqrt(sxx * syy))


# Up to this many distinct values in one column (or group), quantiles are read from
# one ``percentile`` aggregate over the value counts, whose buffer holds them in one
# task; beyond it, from ranks over sorted partitions. Both give the same numbers.
PERCENTILE_BUFFER_LIMIT = 2_000_000


def column_counts(df: DataFrame, cols: list[str], rsd: float = 0.05) -> dict[str, tuple[int, int, int]]:
    """(rows, non-null values, estimated distinct values) per column, in one grouped job."""
    if not cols:
        return {}
    v = F.col("value")
    stats = long_format(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(v).alias("n"), F.approx_count_distinct(v, rsd).alias("d"))
    found = {r["column_name"]: (int(r["rows"]), int(r["n"]), int(r["d"])) for r in stats.collect()}
    return {c: found.get(c, (0, 0, 0)) for c in cols}


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     buffer_limit: int = PERCENTILE_BUFFER_LIMIT,
                     counts: dict[str, tuple[int, int, int]] | None = None) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles (position p*(n-1)) of non-null values per column.

    Returns ``{column: [q(p) for p in probs]}``; an all-null column gives Nones.
    ``counts`` from :func:`column_counts` saves the sketch pass when the
    caller needs the counts anyway.
    NaN counts as null.
    """
    if not cols:
        return {}
    counts = counts if counts is not None else column_counts(df, cols)
    small = [c for c in cols if counts[c][2] <= buffer_limit]
    large = [c for c in cols if counts[c][2] > buffer_limit]
    found: dict[str, list] = {}
    for chosen, method in ((small, percentile_quantiles), (large, rank_quantiles)):
        if chosen:
            counted = value_counts(long_format(df, chosen), ["column_name"], "value")
            found.update({r["column_name"]: list(r["qs"]) for r in method(counted, ["column_name"], probs).collect()})
    return {c: found.get(c, [None] * len(probs)) for c in cols}


def value_counts(df: DataFrame, key_cols: list[str], value: str) -> DataFrame:
    """Rows (keys..., ``__value``, ``__rows``) per key and distinct number; null and NaN are left out.

    Equal values meet before the shuffle, so a value repeated a billion times is one row per map task.
    """
    v = F.col("__value")
    return (df.select(*key_cols, F.col(value).cast("double").alias("__value")).where(v.isNotNull() & ~F.isnan(v))
            .groupBy(*key_cols, "__value").agg(F.count(F.lit(1)).alias("__rows")))


def counted_quantiles(counted: DataFrame, key_cols: list[str], probs: list[float],
                      buffer_limit: int = PERCENTILE_BUFFER_LIMIT) -> DataFrame:
    """(keys..., ``qs``) from stored value counts, by the method that fits the key with the most distinct values."""
    widest = counted.groupBy(*key_cols).count().agg(F.max("count")).first()[0] or 0
    return (percentile_quantiles if widest <= buffer_limit else rank_quantiles)(counted, key_cols, probs)


def percentile_quantiles(counted: DataFrame, key_cols: list[str], probs: list[float]) -> DataFrame:
    """(keys..., ``qs``) from value counts, with each key's distinct values in one aggregation buffer."""
    wanted = F.array(*[F.lit(float(p)) for p in probs])
    return counted.groupBy(*key_cols).agg(F.percentile("__value", wanted, F.col("__rows")).alias("qs"))


def rank_quantiles(counted: DataFrame, key_cols: list[str], probs: list[float],
                   rows_per_partition: int = 1_000_000) -> DataFrame:
    """(keys..., ``qs``) from value counts, for keys with any number of distinct values.

    The counts are range-partitioned by key and value. The rows in each
    partition give the ranks it covers, and only partitions that cover a wanted
    rank (the ones next to position p*(n-1)) are sorted to read its value off.
    """
    counted = materialize(counted.select(F.struct(*key_cols).alias("key"), "__value", "__rows"), "value-counts")
    parts = max(1, math.ceil(counted.count() / rows_per_partition))
    ranged = materialize(counted.repartitionByRange(parts, "key", "__value").withColumn("part", F.spark_partition_id()),
                         "ranged-values")

    rows, before = F.col("rows"), F.col("before")
    key = Window.partitionBy("key")
    pieces = ranged.groupBy("key", "part").agg(F.sum("__rows").alias("rows"))
    pieces = pieces.select("*", (F.sum("rows").over(key.orderBy("part")) - rows).alias("before"),
                           F.sum("rows").over(key).alias("n"))
    positions = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("n") - 1)).alias("at"))
                          for i, p in enumerate(probs)])
    low, high = F.floor("at"), F.ceil("at")
    wanted = (pieces.select("key", "part", "rows", "before", F.inline(positions))
              .where((high >= before) & (low < before + rows)))

    ranks = Window.partitionBy("key", "part").orderBy("__value")
    start = before + F.sum("__rows").over(ranks) - F.col("__rows")
    values = (ranged.join(wanted.select("key", "part", "before").distinct(), ["key", "part"])
              .select("key", "part", "__value", "__rows", start.alias("start")))
    beside = (values.join(wanted.select("key", "part", "i", "at"), ["key", "part"])
              .where((high >= F.col("start")) & (low < F.col("start") + F.col("__rows")))
              .groupBy("key", "i", "at").agg(F.min("__value").alias("a"), F.max("__value").alias("b")))
    between = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(
        (high - F.col("at")) * F.col("a") + (F.col("at") - low) * F.col("b"))
    found = beside.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("i", between.alias("q")))).alias("found"))
    return found.select("key.*", F.col("found.q").alias("qs"))


def top_values(long_df: DataFrame, key_cols: list[str], value_col: str = "value",
               broadcast_limit: int = 1_000_000) -> DataFrame:
    """Per key: non-null count, distinct count, most frequent value and its rows.

    Ties go to the smallest value (binary order, which is code-point order for
    text). Values are counted by a 128-bit fingerprint (two seeded 64-bit
    hashes) plus their length, so only fingerprints are shuffled, never long
    texts; their counts are stored once. The top values are then read back in a second scan:
    where every value occurs once it is the key's plain minimum (a partial aggregate); elsewhere the
    rows whose fingerprint has the top count are matched against the
    candidate fingerprints, broadcast when their number is below
    ``broadcast_limit``.
    """
    v = F.col(value_col)
    fp = [F.xxhash64(v).alias("__h1"), F.xxhash64(F.lit("fingerprint"), v).alias("__h2"),
          F.length(v).alias("__len")]
    hashed = long_df.where(v.isNotNull()).select(*key_cols, value_col, *fp)
    fp_cols = ["__h1", "__h2", "__len"]
    counted = materialize(hashed.groupBy(*key_cols, *fp_cols).agg(F.count(F.lit(1)).alias("cnt")), "text-counts")
    stats = counted.groupBy(*key_cols).agg(F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"),
                                           F.max("cnt").alias("freq")).collect()
    spark = long_df.sparkSession
    key_fields = [f for f in long_df.schema.fields if f.name in key_cols]
    schema = T.StructType([*key_fields, T.StructField("count", T.LongType()), T.StructField("unique", T.LongType()),
                           T.StructField("freq", T.LongType())])
    stats_df = spark.createDataFrame([tuple(r) for r in stats], schema)
    if not stats:
        return stats_df.withColumn("top", F.lit(None).cast("string")).select(*key_cols, "count", "unique", "top", "freq")
    cands = (counted.join(F.broadcast(stats_df.where(F.col("freq") > 1).select(*key_cols, "freq")), key_cols)
             .where(F.col("cnt") == F.col("freq")).select(*key_cols, *fp_cols, F.lit(True).alias("__top")))
    side = F.broadcast(cands) if cands.count() <= broadcast_limit else cands
    top_df = (hashed.join(F.broadcast(stats_df.select(*key_cols, "freq")), key_cols)
              .join(side, [*key_cols, *fp_cols], "left").where((F.col("freq") == 1) | F.col("__top"))
              .groupBy(*key_cols).agg(F.min(value_col).alias("top")))
    return (stats_df.join(top_df, key_cols, "left")
            .select(*key_cols, "count", "unique", "top", "freq"))


def grouped_quantiles(df: DataFrame, group_cols: list[str], value: str, probs: list[float],
                      buffer_limit: int = PERCENTILE_BUFFER_LIMIT) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, as (group..., qs array).

    Groups without a number (null and NaN only) are left out. A sketch pass
    estimates the distinct values of the largest group, which decides how the
    quantiles are read from the value counts, not what they are.
    """
    widest = (df.where(F.col(value).isNotNull()).groupBy(*group_cols)
              .agg(F.approx_count_distinct(value, 0.05).alias("d")).agg(F.max("d")).first()[0])
    method = percentile_quantiles if widest is None or widest <= buffer_limit else rank_quantiles
    return method(value_counts(df, group_cols, value), group_cols, probs)
