"""Fitted operators on small rows built here, with the expected values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentwise.operators import cleaning, encoding, profiling, reports
from rentwise.operators.stats import column_quantiles, percentile_quantiles, rank_quantiles, value_counts


def nums(spark, values, name="x"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], f"{name} double")


def test_range_repair(spark):
    df = nums(spark, [0, 1, 2, 11, -1, None], "bedrooms")
    model = cleaning.RangeRepair("bedrooms").fit(df)
    assert model.fill == 1.5
    out = [r[0] for r in model.transform(df).collect()]
    assert out == [1.5, 1.0, 2.0, 1.5, -1.0, None]


def test_iqr_clip(spark):
    df = nums(spark, [1, 2, 3, 4, 5, 100, None])
    model = cleaning.IqrClip(["x"]).fit(df)
    q1, q3, lo, hi, applied = model.fences["x"]
    assert (lo, hi, applied) == (-1.5, 8.5, True)
    assert [r[0] for r in model.transform(df).collect()] == [1, 2, 3, 4, 5, 8.5, None]
    rep = model.report(df).first()
    assert rep.clamped == 1


def test_iqr_clip_skips(spark):
    few = nums(spark, [1, 2, 3, 100])
    flat = nums(spark, [1, 1, 1, 1, 9])
    assert not cleaning.IqrClip(["x"]).fit(few).fences["x"][4]
    m = cleaning.IqrClip(["x"]).fit(flat)
    assert not m.fences["x"][4]
    assert [r[0] for r in m.transform(flat).collect()] == [1, 1, 1, 1, 9]


def test_median_and_mode(spark):
    df = nums(spark, [1, 2, 3, 4, None])
    m = cleaning.MedianImputer(["x"]).fit(df)
    assert m.medians["x"] == 2.5 and m.nulls["x"] == 1
    assert [r[0] for r in m.transform(df).collect()][-1] == 2.5
    s = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    mm = cleaning.ModeImputer(["c"]).fit(s)
    assert mm.modes["c"] == "a" and mm.nulls["c"] == 1


def test_standardize(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (4.0, 7.0)], "a double, b double")
    out = cleaning.Standardizer(["a", "b"]).fit(df).transform(df).collect()
    assert [round(r.a, 6) for r in out] == [-1.341641, -0.447214, 0.447214, 1.341641]
    assert all(r.b == 0.0 for r in out)


def test_skew(spark):
    df = spark.createDataFrame([(1.0, 7.0, 1.0), (2.0, 7.0, 2.0), (3.0, 7.0, None), (4.0, None, None),
                                (5.0, None, None), (100.0, None, None)], "a double, b double, c double")
    got = {r.column_name: r.skew for r in profiling.skew_table(df, ["a", "b", "c"]).collect()}
    assert got["a"] == pytest.approx(2.442473, abs=1e-6)
    assert got["b"] == 0.0
    assert got["c"] is None


def test_skewed_log1p_selection(spark):
    df = spark.createDataFrame([(1.0, -1.0, 3.0), (2.0, -2.0, 1.0), (3.0, -3.0, 2.0), (100.0, 100.0, 2.0)],
                               "a double, b double, price double")
    m = cleaning.SkewedLog1p(["a", "b", "price"]).fit(df)
    assert m.columns == ["a", "price"]


def test_histogram_edges(spark):
    df = nums(spark, [0, 1, 2, 3, 4, None])
    h = {r.bin: r for r in profiling.histograms(df, ["x"], bins=4).collect()}
    assert [h[b]["count"] for b in range(1, 5)] == [1, 1, 1, 2]
    flat = profiling.histograms(nums(spark, [7, 7]), ["x"], bins=4).collect()
    assert min(r.lo for r in flat) == 6.5 and max(r.hi for r in flat) == 7.5
    assert profiling.histograms(nums(spark, [None, None]), ["x"]).count() == 0


def test_text_describe_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None)], "c string, d string")
    got = {r.column_name: r for r in profiling.text_describe(df).collect()}
    assert (got["c"]["count"], got["c"].unique, got["c"].top, got["c"].freq) == (4, 2, "a", 2)
    assert (got["d"]["count"], got["d"].unique, got["d"].top, got["d"].freq) == (0, 0, None, None)


def test_detect_categoricals_boundary(spark):
    rows = [(str(i % 99), str(i % 100), None) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    assert profiling.detect_categoricals(df) == {"a": 99, "c": 0}


def test_quantile_methods_agree(spark):
    vals = [float((i * 7919) % 1000) / 7 for i in range(2000)] + [None, 3.0, 3.0]
    df = nums(spark, vals)
    exact = column_quantiles(df, ["x"], [0.0, 0.25, 0.5, 0.9, 1.0])["x"]
    counted = value_counts(df.withColumn("k", F.lit("x")), ["k"], "x")
    ranked = rank_quantiles(counted, ["k"], [0.0, 0.25, 0.5, 0.9, 1.0], rows_per_partition=300).first()["qs"]
    assert ranked == pytest.approx(exact, rel=1e-12)


def test_quantile_methods_agree_on_odd_groups(spark):
    nan = float("nan")
    rows = [(f"g{k % 40}", k % 3, float(k * 31 % 97)) for k in range(1500)]
    rows += [("ties", 0, 5.0)] * 50 + [("one", None, 2.5), (None, 1, 1.0), (None, 1, 4.0), (None, None, 7.0)]
    rows += [("empty", 0, None), ("empty", 0, nan), ("mixed", 0, nan), ("mixed", 0, 3.0), ("mixed", 0, None)]
    df = spark.createDataFrame(rows, "a string, b int, v double")
    counted, probs = value_counts(df, ["a", "b"], "v"), [0.0, 0.1, 0.5, 0.75, 1.0]
    expected = {}
    for a, b, v in rows:
        if v is not None and v == v:
            expected.setdefault((a, b), []).append(v)
    for method in (percentile_quantiles, lambda *args: rank_quantiles(*args, rows_per_partition=100)):
        got = {(r.a, r.b): r.qs for r in method(counted, ["a", "b"], probs).collect()}
        assert got.keys() == expected.keys()
        for key, values in expected.items():
            values = sorted(values)
            for p, q in zip(probs, got[key], strict=True):
                at = p * (len(values) - 1)
                low = int(at)
                high = min(low + 1, len(values) - 1)
                assert q == pytest.approx(values[low] + (at - low) * (values[high] - values[low]), rel=1e-12)


def test_range_repair_without_the_column(spark):
    df = nums(spark, [1, 2])
    assert cleaning.RangeRepair("bedrooms").fit(df).transform(df).columns == ["x"]


def test_encodings(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("b", 60.0), (None, 70.0), ("c", None)],
                               "lvl string, price double")
    stats = encoding.collect_stats(df, ["lvl"], "price")["lvl"]
    g = encoding.target_mean(df, "price")
    codes = encoding.target_codes(stats, g)
    assert g == 40.0
    assert codes["a"] == pytest.approx(35.833333, abs=1e-6)
    assert codes["b"] == pytest.approx(41.818182, abs=1e-6)
    assert codes["c"] == 40.0
    freq = encoding.frequency_codes(encoding.collect_stats(
        spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "lvl string"), ["lvl"])["lvl"])
    assert freq == {"a": pytest.approx(2 / 3), "b": pytest.approx(1 / 3)}


def test_label_codes_first_appearance(spark):
    df = spark.createDataFrame([(0, "b"), (1, None), (2, "a"), (3, "b")], "pos int, lvl string")
    stats = encoding.collect_stats(df, ["lvl"], order_col="pos")["lvl"]
    codes = encoding.label_codes(stats)
    out = df.select("pos", encoding.map_lookup(F.col("lvl"), codes, -1, "int").alias("c")).orderBy("pos").collect()
    assert [r.c for r in out] == [0, -1, 1, 0]


def test_rare_merge_and_one_hot(spark):
    df = spark.createDataFrame([("a",)] * 10 + [("b",)] * 9 + [(None,)] * 12, "lvl string")
    stats = encoding.collect_stats(df, ["lvl"])["lvl"]
    assert stats.rare() == ["b"]
    frequent, levels = encoding.rare_one_hot_levels(stats)
    assert frequent == ["a", "nan"] and levels == ["Other", "a", "nan"]     # 12 nulls are a frequent level
    plain = df.select(*encoding.one_hot_exprs(F.col("lvl"), "lvl", stats.levels))
    assert plain.columns == ["lvl_a", "lvl_b"]
    assert plain.where("lvl_a = 0 and lvl_b = 0").count() == 12


def test_policies_at_boundaries():
    assert [encoding.configured_method(k, True) for k in (3, 4, 5, 6, 20, 21)] == \
        ["one_hot", "label", "label", "one_hot", "one_hot", "target"]
    assert [encoding.cardinality_method(k, True) for k in (4, 5, 50, 51, 99)] == \
        ["one_hot", "target_encoding", "target_encoding", "target_encoding_with_rare_merge",
         "target_encoding_with_rare_merge"]
    assert encoding.cardinality_method(30, False) == "frequency_encoding"


def test_box_stats(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 5, 100]], "grp string, price double")
    r = reports.box_stats(df, "x", F.col("grp")).first()
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 5.0, 1)


def test_grouped_quantiles_rank_path(spark):
    from rentwise.operators.stats import grouped_quantiles

    rows = [("a", float(i % 37)) for i in range(500)] + [("b", float(i) / 3) for i in range(300)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    small = {r.g: r.qs for r in grouped_quantiles(df, ["g"], "v", [0.1, 0.5, 0.75]).collect()}
    ranked = {r.g: r.qs for r in grouped_quantiles(df, ["g"], "v", [0.1, 0.5, 0.75], buffer_limit=10).collect()}
    assert set(small) == set(ranked) == {"a", "b"}
    for g in small:
        assert ranked[g] == pytest.approx(small[g], rel=1e-12)


def test_shared_pass_equals_clip_then_median(spark, sf001):
    from rentwise.operators.cleaning import IqrClip, MedianImputer, fit_iqr_clip_and_median_fill
    from rentwise.operators.stats import numeric_columns
    from rentwise.plans.common import listings

    df = listings(spark, sf001)
    cols = numeric_columns(df, exclude=["id"])
    # Small frames too, with odd and even counts, heavy tails and nulls.
    tails = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 1000]] + [(None,)], "x double")
    even = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 50, -40]], "x double")
    for frame, names in [(df, cols), (tails, ["x"]), (even, ["x"])]:
        clip, fill = fit_iqr_clip_and_median_fill(frame, names)
        step = IqrClip(names).fit(frame)
        assert clip.fences == step.fences
        separate = MedianImputer(names).fit(step.transform(frame))
        assert fill.medians == separate.medians
        assert fill.nulls == separate.nulls


def test_stacked_box_stats_equal_one_grouping_at_a_time(spark):
    from rentwise.operators.reports import box_stats, box_stats_by

    rows = [("a", "x", float(v)) for v in [1, 2, 3, 4, 100]] + [("b", "x", float(v)) for v in [5, 5, 5]] + \
           [("a", "y", float(v)) for v in [-3, 0, 7]] + [("b", "y", None)]
    df = spark.createDataFrame(rows, "g1 string, g2 string, price double")
    stacked = {tuple(r) for r in box_stats_by(df, [("first", F.col("g1")), ("second", F.col("g2"))]).collect()}
    single = {tuple(r) for r in box_stats(df, "first", F.col("g1")).collect()} | \
             {tuple(r) for r in box_stats(df, "second", F.col("g2")).collect()}
    assert stacked == single
    assert {(r[0], r[1]) for r in stacked} == {("first", "a"), ("first", "b"), ("second", "x"), ("second", "y")}


def test_fixed_clip_keeps_nulls_and_other_tables(spark):
    df = spark.createDataFrame([(1, 20.0), (2, 100.0), (3, 700.5), (4, 9000.0), (5, None)], "id long, area double")
    clipped = cleaning.FixedClip("area", 100.0, 5000.0).fit(df).transform(df)
    assert [r.area for r in clipped.orderBy("id").collect()] == [100.0, 100.0, 700.5, 5000.0, None]
    assert cleaning.FixedClip("area").fit(df).transform(df.select("id")).columns == ["id"]
