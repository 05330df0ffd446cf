"""Model checks with small ensembles: finite predictions, importances, preprocessing and metrics."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from rentwise.plans import modeling
from rentwise.plans.common import score_listings


def test_focused_preprocessing_fills_and_flags(spark, sf001):
    out = modeling.focused_feature_preprocessing(spark, sf001)
    assert out.count() == score_listings(spark, sf001).count()
    nulls = out.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in modeling.FOCUSED_NUMERIC + ["property_type"]])
    assert all(v == 0 for v in nulls.first())


def test_quantiles_do_not_depend_on_the_method(spark):
    from rentwise.operators.stats import column_quantiles

    values = [float(k % 13) for k in range(40)] + [float("nan")] * 5 + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "v double")
    plain = column_quantiles(df, ["v"], [0.25, 0.5, 0.9])
    assert plain == column_quantiles(df, ["v"], [0.25, 0.5, 0.9], buffer_limit=1)
    kept = sorted(v for v in values if v is not None and v == v)
    assert plain["v"][1] == (kept[19] + kept[20]) / 2


def test_importance_share_of_an_earlier_run(spark, tmp_path):
    shares = [(f, 0.5 if f == "dist_to_center" else 0.1 if f in modeling.DERIVED_FEATURES else 0.0) for f in modeling.VALIDATION_FEATURES]
    spark.createDataFrame(shares, "feature string, importance double").write.parquet(f"{tmp_path}/importance")
    share, top = modeling.derived_feature_importance_share(spark, "", job_dir=str(tmp_path)).first()
    assert (round(share, 9), top) == (1.0, "dist_to_center")
