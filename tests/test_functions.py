"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rentwise.functions import (
    host_age_years,
    host_tenure_days,
    host_type,
    parse_price,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_parse_price(spark):
    values = ["$1,200.00", " $5 ", "", "nan", "None", "ask", "12d", None, "$ 95", "£5", "1e3", " $7.50 "]
    rows = one_col(spark, values).select("i", parse_price("v").alias("p")).orderBy("i").collect()
    assert [r.p for r in rows] == [1200.0, 5.0, None, None, None, None, None, None, 95.0, None, None, 7.5]


def test_host_dates(spark):
    df = one_col(spark, ["2022-01-01", "2025-09-15", "unknown", "2021-12-31", None, "2022-1-1"])
    rows = df.select("i", host_tenure_days("v").alias("t"), host_age_years("v").alias("a"),
                     host_type(host_age_years("v")).alias("h")).orderBy("i").collect()
    assert [r.t for r in rows] == [1352, -1, None, 1353, None, None]
    assert [r.a for r in rows] == [4, 1, None, 5, None, None]
    assert [r.h for r in rows] == ["新房东", "新房东", "新房东", "老房东", "新房东", "新房东"]


def test_log_transform_round_trip(spark):
    df = one_col(spark, [0.0, 1.0, 150.0], "double")
    back = [r[0] for r in df.orderBy("i").select(F.expm1(F.log1p("v"))).collect()]
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(back, [0.0, 1.0, 150.0]))
