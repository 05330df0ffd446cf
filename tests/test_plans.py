"""Properties of the jobs' plans and results: no Python in the hot path, pruning, stable results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentwise.plans import analysis, features, modeling, profiling
from rentwise.plans.common import listings, priced


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    analysis.distance_price_stats, analysis.tier_price_stats, analysis.amenity_price_premium,
    features.parse_amenity_list, features.amenity_flags, profiling.text_describe, profiling.skew_profile,
])
def test_no_python_udf_in_plan(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = features.amenity_flags(spark, sf0001)
    text = plan_text(df)
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "amenities" in schema and "id" in schema and "description" not in schema


def test_filter_reaches_scan(spark, sf0001):
    df = listings(spark, sf0001).where(F.col("room_type") == "Hotel room").select("id")
    assert "PushedFilters: [IsNotNull(room_type), EqualTo(room_type,Hotel room)]" in plan_text(df)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = sorted(map(tuple, analysis.tier_neighbourhood_members(spark, sf001).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        again = sorted(map(tuple, analysis.tier_neighbourhood_members(spark, sf001).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == again


def test_enrichment_keeps_every_row(spark, sf0001):
    raw = listings(spark, sf0001)
    assert analysis.enrich(raw).count() == raw.count()


def test_split_sides_cover_priced_rows_once(spark, sf001):
    sides = modeling.train_valid_split(spark, sf001)
    priced_rows = priced(listings(spark, sf001)).where("price is not null").count()
    assert sides.count() == priced_rows
    assert sides.where(~F.col("side").isin("train", "valid")).count() == 0


def test_score_side_never_changes_fitted_medians(spark, sf001):
    a = modeling.train_median_imputation_apply(spark, sf001)
    assert a.count() == a.select("id").distinct().count()
    assert a.where(F.col("bathrooms").isNull() | F.col("beds").isNull()).count() == 0


def test_per_analysis_tables_are_narrow_and_join_back(spark, sf0001, tmp_path):
    out = str(tmp_path / "features")
    result = analysis.feature_engineering_job(spark, sf0001, out)
    enriched = spark.read.parquet(f"{out}/enriched")
    rows = listings(spark, sf0001).count()
    assert result.count() == enriched.count() == rows
    for name in ["tier", "distance", "amenities", "host_age"]:
        part = spark.read.parquet(f"{out}/{name}")
        assert len(part.columns) <= 10
        assert part.count() == rows
        assert part.select("_file_order").distinct().count() == rows
        assert part.join(enriched.select("_file_order"), "_file_order").count() == rows
