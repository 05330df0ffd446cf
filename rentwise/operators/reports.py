"""Price reports by group: tiers, distance bands, host types, amenities, box plots, trends.

Grouped reports leave out null keys unless a label table fixes the groups;
``count`` counts non-null prices, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import price_tier
from rentwise.operators.stats import (
    column_counts,
    column_quantiles,
    counted_quantiles,
    grouped_quantiles,
    pearson,
    q,
    value_counts,
)
from rentwise.sources.scratch import materialize


def price_stats_by(df: DataFrame, group_col: str, price: str = "price", std: bool = False) -> DataFrame:
    """Mean, interpolated median and count of non-null prices per group (null groups left out)."""
    keyed = df.where(q(group_col).isNotNull()).select(q(group_col).alias(group_col), q(price).alias("__p"))
    moments = keyed.groupBy(group_col).agg(F.avg("__p").alias("mean_price"), F.count("__p").alias("count"),
                                           *([F.stddev_samp("__p").alias("std_price")] if std else []))
    medians = grouped_quantiles(keyed, [group_col], "__p", [0.5]).select(
        group_col, F.col("qs")[0].alias("median_price"))
    cols = [group_col, "mean_price", "median_price", "count"] + (["std_price"] if std else [])
    return moments.join(medians, group_col, "left").select(*cols)


def price_stats_by_tier(df: DataFrame, price: str = "price") -> DataFrame:
    """Mean, interpolated median and count of non-null prices per ``tier``, cut at the quartiles of all of them.

    A price's tier depends on nothing but the price, so one scan that counts the
    distinct prices gives the quartiles and all statistics.
    """
    counts = materialize(value_counts(df.select(F.lit("all").alias("rows"), q(price).alias("__p")), ["rows"], "__p"), "price-counts")
    cuts = counted_quantiles(counts, ["rows"], [0.25, 0.5, 0.75]).first()
    tiers = counts.select(price_tier("__value", *(cuts["qs"] if cuts else [None] * 3)).alias("tier"), "__value", "__rows")
    total = F.sum("__rows")
    means = tiers.groupBy("tier").agg((F.sum(F.col("__value") * F.col("__rows")) / total).alias("mean_price"), total.alias("count"))
    medians = counted_quantiles(tiers, ["tier"], [0.5]).select("tier", F.col("qs")[0].alias("median_price"))
    return means.join(medians, "tier").select("tier", "mean_price", "median_price", "count")


def ordered_by_labels(spark: SparkSession, stats: DataFrame, key: str, labels: list[tuple[str, int]],
                      order_name: str) -> DataFrame:
    """Report rows in a fixed label order; labels with no rows appear with count 0 and null statistics."""
    frame = spark.createDataFrame(labels, f"{key} string, {order_name} int")
    out = F.broadcast(frame).join(stats, key, "left")
    cols = [F.col(key), F.col(order_name)]
    for c in stats.columns:
        if c == key:
            continue
        cols.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c == "count" else F.col(c))
    return out.select(*cols).orderBy(order_name)


def price_quartiles(df: DataFrame, price: str = "price") -> tuple[int, float | None, float | None, float | None]:
    """(n, q1, q2, q3): count and interpolated quartiles of the non-null prices."""
    counts = column_counts(df, [price])
    q1, q2, q3 = column_quantiles(df, [price], [0.25, 0.5, 0.75], counts=counts)[price]
    return counts[price][1], q1, q2, q3


def approximate_quartiles(df: DataFrame, price: str = "price", accuracy: int = 10_000) -> DataFrame:
    """Exact n and approximate quartiles from Spark's quantile sketch.

    Each value is an observed price whose rank is within n / ``accuracy`` of
    p*n; the sketch has a fixed size per partition, so this scales to any
    table size in one pass with no shuffle of values.
    """
    p = q(price)
    return df.agg(F.count(p).alias("n"),
                  F.percentile_approx(p, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("qs")
                  ).select("n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q2"), F.col("qs")[2].alias("q3"))


def flag_means(df: DataFrame, flags: dict[str, Column], price: str = "price") -> DataFrame:
    """Per flag: mean price with the flag set and without, and the relative premium in percent."""
    p = q(price)
    aggs = []
    for i, (name, flag) in enumerate(flags.items()):
        aggs += [F.avg(F.when(flag == 1, p)).alias(f"w{i}"), F.avg(F.when(flag == 0, p)).alias(f"o{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("amenity"), F.col(f"w{i}").alias("mean_with"),
                        F.col(f"o{i}").alias("mean_without")) for i, name in enumerate(flags)]
    rows = agg.select(F.inline(F.array(*structs)))
    premium = F.when(F.col("mean_without") != 0,
                     (F.col("mean_with") - F.col("mean_without")) / F.col("mean_without") * 100)
    return rows.select("amenity", "mean_with", "mean_without", premium.alias("premium"))


def flag_prevalence(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Per flag: percentage of all rows with the flag set."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.sum(f).alias(f"s{i}") for i, f in enumerate(flags.values())])
    structs = [F.struct(F.lit(name).alias("amenity"),
                        F.try_divide(F.col(f"s{i}") * 100.0, F.col("__rows")).alias("percent"))
               for i, name in enumerate(flags)]
    return agg.select(F.inline(F.array(*structs)))


def correlations(df: DataFrame, variables: list[str], price: str = "price") -> DataFrame:
    """Per variable: complete pairs with price and their Pearson correlation; one aggregate."""
    p = q(price).cast("double")
    aggs = []
    for i, v in enumerate(variables):
        x = q(v).cast("double")
        aggs += [F.regr_count(p, x).alias(f"n{i}"), pearson(x, p).alias(f"r{i}")]
    structs = [F.struct(F.lit(v).alias("variable"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
               for i, v in enumerate(variables)]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def linear_fit(df: DataFrame, x: str, y: str = "price") -> DataFrame:
    """Least-squares line y = intercept + slope*x over complete pairs; null slope for n < 2 or constant x."""
    xc, yc = q(x).cast("double"), q(y).cast("double")
    ok = (F.regr_count(yc, xc) >= 2) & (F.regr_sxx(yc, xc) > 0)
    return df.agg(F.regr_count(yc, xc).alias("n"),
                  F.when(ok, F.regr_slope(yc, xc)).alias("slope"),
                  F.when(ok, F.regr_intercept(yc, xc)).alias("intercept"),
                  F.min(F.when(yc.isNotNull(), xc)).alias("lo"),
                  F.max(F.when(yc.isNotNull(), xc)).alias("hi"))


def trend_points(fit: DataFrame, points: int = 100) -> DataFrame:
    """The fitted line at ``points`` evenly spaced x values from lo to hi inclusive."""
    i = F.col("point")
    step = F.when(F.lit(points) > 1, (F.col("hi") - F.col("lo")) / (points - 1)).otherwise(F.lit(0.0))
    dist = F.when(i == points - 1, F.col("hi")).otherwise(F.col("lo") + i * step)
    return (fit.where(F.col("lo").isNotNull())
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .select(F.col("point").cast("int").alias("point"), dist.alias("distance"),
                    (F.col("intercept") + F.col("slope") * dist).alias("predicted")))


def box_stats(df: DataFrame, grouping: str, group: Column, price: str = "price") -> DataFrame:
    """Quartiles, whiskers (furthest prices within 1.5 IQR) and outlier count per group of one grouping."""
    return box_stats_by(df, [(grouping, group)], price)


def box_stats_by(df: DataFrame, groupings: list[tuple[str, Column]], price: str = "price") -> DataFrame:
    """Box-plot statistics of ``price`` per group of several groupings, in the passes of one.

    Each row is stacked once per grouping as (grouping, group, price), so the
    quantile sketch, the quartiles and the whisker aggregate each read the
    table once, whatever the number of groupings. Quartiles come per
    (grouping, group); the fences (one row per group, broadcast) are joined
    back for the whiskers, the furthest prices within 1.5 IQR, and the
    outliers, the prices beyond them.
    """
    keys = ["grouping", "group"]
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("grouping"), col.cast("string").alias("group"))
                                  for name, col in groupings]))
    base = (df.where(q(price).isNotNull())
              .select(stacked.alias("__g"), q(price).alias("__p"))
              .select("__g.grouping", "__g.group", "__p"))
    quart = grouped_quantiles(base, keys, "__p", [0.25, 0.5, 0.75])
    quart = quart.select(*keys, F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                         F.col("qs")[2].alias("q3"))
    fences = quart.select("*", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lf"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("uf"))
    x = F.col("__p")
    whisk = (base.join(F.broadcast(fences.select(*keys, "lf", "uf")), keys)
             .groupBy(*keys).agg(F.min(F.when(x >= F.col("lf"), x)).alias("whisker_low"),
                                 F.max(F.when(x <= F.col("uf"), x)).alias("whisker_high"),
                                 F.count_if((x < F.col("lf")) | (x > F.col("uf"))).alias("_outside")))
    out = fences.join(whisk, keys)
    return out.select("grouping", "group", "q1", "median", "q3",
                      "whisker_low", "whisker_high", F.col("_outside").cast("bigint").alias("outliers"))
