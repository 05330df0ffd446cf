"""What each listing feature adds to the nightly price while all others are held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import ordinal_map
from rentwise.operators.stats import q
from rentwise.plans.analysis import enrich
from rentwise.plans.common import listings
from rentwise.plans.modeling import BASE_FEATURES, HOST_TYPE_CODES

EFFECT_FEATURES = [*BASE_FEATURES, "dist_to_center", "has_washer", "has_dryer", "host_age_years", "host_type"]
#: Features count as dependent where their correlations have an eigenvalue below this.
DEPENDENT = 1e-10


def least_squares(df: DataFrame, features: list[str], target: str) -> dict[str, float] | None:
    """Coefficients of ``target`` on all features and ``intercept``, or None if they aren't unique.

    Two aggregates: the means, then the products of the centred columns. What the
    driver solves has one row per feature, whatever the number of rows.
    """
    columns = [*features, target]
    x = [q(c).cast("double") for c in columns]
    means = df.agg(*[F.avg(c).alias(f"m{k}") for k, c in enumerate(x)]).first()
    if means["m0"] is None:
        return None
    centred = df.select(*[(c - F.lit(means[f"m{k}"])).alias(f"c{k}") for k, c in enumerate(x)])
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = centred.agg(*[F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"s{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((len(x), len(x)))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"s{i}_{j}"]
    own, with_target = products[:-1, :-1], products[:-1, -1]
    size = np.sqrt(np.diag(own))
    if not (size > 1e-9 * np.abs(np.array(means[:-1]))).all():
        return None     # a constant feature can't be told from the intercept
    scaled = own / np.outer(size, size)
    if np.linalg.eigvalsh(scaled)[0] < DEPENDENT:
        return None
    slopes = np.linalg.solve(scaled, with_target / size) / size
    intercept = means[len(features)] - float(slopes @ np.array(means[:-1]))
    return {**dict(zip(features, slopes.tolist(), strict=True)), "intercept": intercept}


def adjusted_price_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of each feature in a linear model of log price, and what one more unit of it adds in percent."""
    df = enrich(listings(spark, data_dir), tiers=False).withColumn("host_type", ordinal_map("host_type", HOST_TYPE_CODES))
    rows = df.select(*EFFECT_FEATURES, F.log1p("price").alias("log_price")).na.drop()
    found = least_squares(rows, EFFECT_FEATURES, "log_price") or {}
    return (spark.createDataFrame([(f, found.get(f)) for f in [*EFFECT_FEATURES, "intercept"]], "feature string, coefficient double")
            .withColumn("percent", F.expm1("coefficient") * 100))
