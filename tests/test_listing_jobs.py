"""The jobs on listing snapshots, CSV imports, score matrices, drift and effects against plain Python, and their laws."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentwise.operators import encoding as enc
from rentwise.plans import drift, effects, encoding, io, modeling, snapshots
from rentwise.plans.common import cleaned_listings, listings
from rentwise.sources.csv import NA_TOKENS, as_inferred, infer_types


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def close(a, b) -> bool:
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


# ------------------------------------------------------------ CSV import

def test_inferred_types_match_the_tables(spark, data, tmp_path):
    table = pq.read_table(os.path.join(data, "listings.parquet"))
    want = []
    for k, name in enumerate(table.column_names, 1):
        values = [v for v in table[name].to_pylist() if v is not None and v not in NA_TOKENS]
        if not values:
            kind = "float"
        elif pa.types.is_string(table[name].type):
            kind = "text"
        else:
            kind = "integer" if pa.types.is_integer(table[name].type) and len(values) == len(table) else "float"
        want.append((name, k, kind, len(values)))
    assert sorted(map(tuple, io.inferred_csv_import_job(spark, data, str(tmp_path)).collect())) == sorted(want)
    typed = spark.read.parquet(f"{tmp_path}/typed")
    ids = lambda df: Counter(r[0] for r in df.select("id").collect())
    assert typed.schema["id"].dataType.simpleString() == "bigint" and ids(typed) == ids(listings(spark, data))


def test_cells_decide_the_type(spark):
    cells = {"whole": ["1", "-2", "900000000000112174"], "gap": ["900000000000112174", None, "3"], "huge": ["9" * 30, "1", "2"],
             "point": ["1.", ".5", "-2e3"], "mixed": ["1", "2", "3x"], "date": ["2025-09-14"] * 3, "none": [None] * 3, "price": ["$1", "2", "3"]}
    df = spark.createDataFrame(list(zip(*cells.values(), strict=True)), ", ".join(f"{c} string" for c in cells))
    found = {c.name: (c.kind, c.type) for c in infer_types(df)}
    assert found == {"whole": ("integer", "bigint"), "gap": ("float", "bigint"), "huge": ("integer", "string"), "point": ("float", "double"),
                     "mixed": ("text", "string"), "date": ("text", "string"), "none": ("float", "double"), "price": ("text", "string")}
    assert [r["gap"] for r in as_inferred(df, infer_types(df)).collect()] == [900000000000112174, None, 3]
    assert {c.kind for c in infer_types(df.limit(0))} == {"float"}


# ------------------------------------------------------------ snapshots and intake


def test_latest_row_prefers_dates_and_is_repeatable(spark):
    rows = [(1, "unknown", "a"), (1, "2025-09-14", "b"), (1, "2025-09-15", None), (1, "2025-09-15", "c"), (2, "x", "d"), (2, None, "e"), (2, "y", None)]
    df = spark.createDataFrame(rows, "id long, last_scraped string, price string")
    want = {(1, "2025-09-15", "c"), (2, "y", None)}
    assert {tuple(r) for r in snapshots.latest_rows(df).collect()} == want
    assert {tuple(r) for r in snapshots.latest_rows(df.orderBy(F.desc("price")).unionByName(df)).collect()} == want


def test_intake_resumes_and_finds_distant_copies(spark, tmp_path):
    """Files arrive between two calls; the second call counts only what is new."""
    rows = [(1, "d1", "$5.00", None), (1, "d1", "$5.00", None), (2, "d1", None, "x"), (2, "d1", "  ", "x"), (3, "d1", "n/a", "x"), (4, "d2", "$1,000", "")]
    later = [(1, "d1", "$5.00", None), (4, "d2", "$1,000", None), (5, None, "$7", "x"), (3, "d1", "n/a", "x")]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "id long, last_scraped string, price string, name string"
    report = lambda: {tuple(r) for r in snapshots.intake_report(spark, out).collect()}
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(source)
    snapshots.take_in_scrapes(spark, source, out, files_per_batch=1)
    assert report() == {("d1", 5, 1, 2, 1, 1), ("d2", 1, 0, 0, 0, 1)}
    snapshots.take_in_scrapes(spark, source, out)
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(source)
    snapshots.take_in_scrapes(spark, source, out)
    assert report() == {("d1", 7, 3, 2, 1, 1), ("d2", 2, 0, 0, 0, 2), (None, 1, 0, 0, 0, 1)}
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/rows").where("status = 'training'").select("nightly_price").collect()) == [5, 7, 1000, 1000]


# ------------------------------------------------------------ encodings

def plain_levels(rows: list[dict]) -> dict[str, int]:
    """Distinct values of each text column that has fewer than 100."""
    text = [c for c in rows[0] if any(isinstance(r[c], str) for r in rows)]
    return {c: n for c in text if (n := len({r[c] for r in rows} - {None})) < 100}


def plain_merge(rows: list[dict], column: str, levels: int) -> dict:
    counts = Counter(r[column] for r in rows)
    return {v: "Other" if levels > 50 and n < 10 else v for v, n in counts.items() if v is not None}


def plain_smoothed(prices: list[float], mean: float | None) -> float | None:
    return mean if not prices or mean is None else (sum(prices) + 10 * mean) / (len(prices) + 10)


def test_score_matrix_matches_plain_encoding(spark, data):
    fitted, score = rows_of(data, "cleaned_listings"), rows_of(data, "score_listings")
    mean = np.mean([r["price"] for r in fitted if r["price"] is not None])
    want = {}
    for column, k in plain_levels(fitted).items():
        merged, prices = plain_merge(fitted, column, k), defaultdict(list)
        for r in fitted:
            if r[column] is not None and r["price"] is not None:
                prices[merged[r[column]]].append(r["price"])
        for r in score:
            if k <= 4:
                want.update({(r["id"], f"{column}_{v}"): float(r[column] == v) for v in merged})
            else:
                want[r["id"], f"{column}_target_encoded"] = plain_smoothed(prices[merged.get(r[column], ())], mean)
    got = encoding.score_matrix_job(spark, data).collect()
    assert len(got) == len(want) and all(close(r["value"], want[r["id"], r["feature"]]) for r in got)


def test_leak_free_features_match_plain_folds(spark, data):
    rows, want = rows_of(data, "cleaned_listings"), {}
    for column, k in plain_levels(rows).items():
        if k < 5:
            continue
        merged = plain_merge(rows, column, k)
        for fold in range(5):
            outside = [r for r in rows if r["id"] % 5 != fold and r["price"] is not None]
            mean, prices = np.mean([r["price"] for r in outside]), defaultdict(list)
            for r in outside:
                prices[merged.get(r[column])].append(r["price"])
            want.update({(r["id"], f"{column}_target_encoded"): plain_smoothed(prices[merged[r[column]]] if r[column] is not None else [], mean)
                         for r in rows if r["id"] % 5 == fold})
    got = encoding.leak_free_training_matrix_job(spark, data).collect()
    assert len(got) == len(want) and all(close(r["value"], want[r["id"], r["feature"]]) for r in got)


def test_folds_without_prices_have_no_value(spark):
    df = spark.createDataFrame([(5 * k, "abcdef"[k % 6], 7.0) for k in range(12)] + [(1, "a", None)], "id long, kind string, price double")
    model = enc.FoldTargetEncoder(keep=["id"]).fit(df)
    assert {(r["id"], r["value"]) for r in model.features(model.transform(df)).collect()} == {(5 * k, None) for k in range(12)} | {(1, 7.0)}


def test_a_frequent_null_level_keeps_its_dummy(spark):
    df = spark.createDataFrame([("a",)] * 12 + [(None,)] * 11 + [("b",)] * 2, "room_type string")
    stats = enc.collect_stats(df, ["room_type"])["room_type"]
    assert enc.rare_one_hot_levels(stats) == (["a", "nan"], ["Other", "a", "nan"])


# ------------------------------------------------------------ drift and effects

def plain_drift(train: list, score: list, numeric: bool):
    a, b = ([v for v in side if v is not None] for side in (train, score))
    nulls = [1 - len(a) / len(train), 1 - len(b) / len(score)]
    if not a or not b:
        return (*nulls, None, None)
    if numeric:
        a, b, points = np.sort(a), np.sort(b), np.array(a + b, float)
        gaps = np.searchsorted(a, points, "right") / len(a) - np.searchsorted(b, points, "right") / len(b)
        return (*nulls, np.abs(gaps).max(), None)
    p, q = Counter(a), Counter(b)
    return (*nulls, sum(abs(p[v] / len(a) - q[v] / len(b)) for v in p | q) / 2, sum(q[v] for v in q if v not in p) / len(b))


def test_drift_matches_plain_shares(spark, data):
    tables = [pq.read_table(os.path.join(data, f"{name}.parquet")) for name in ("listings", "score_listings")]
    got = {r["column_name"]: r for r in drift.score_drift_report_job(spark, data).collect()}
    assert set(got) == set(tables[0].column_names) & set(tables[1].column_names) - {"id"}
    for name, r in got.items():
        numeric = not pa.types.is_string(tables[0][name].type)
        assert r["kind"] == ("numeric" if numeric else "text")
        want = plain_drift(*(t[name].to_pylist() for t in tables), numeric)
        assert all(close(a, b) for a, b in zip((r["train_nulls"], r["score_nulls"], r["distance"], r["unseen"]), want, strict=True)), (name, r, want)


def test_equal_tables_have_no_drift(spark, data):
    df = listings(spark, data).select("id", "accommodates", "latitude", "price", "name")
    assert all(r["distance"] < 1e-12 and not r["unseen"] for r in drift.drift_report(df, df.unionByName(df)).collect())


def test_effects_match_least_squares(spark, data):
    train, valid = modeling.validation_frame(spark, data)
    rows = train.unionByName(valid).toPandas()
    features = ["host_type_encoded" if f == "host_type" else f for f in effects.EFFECT_FEATURES]
    x = np.column_stack([rows[features].to_numpy(float), np.ones(len(rows))])
    want = np.linalg.lstsq(x, np.log1p(rows["price"].to_numpy(float)), rcond=None)[0]
    got = {r["feature"]: r for r in effects.adjusted_price_effects_job(spark, data).collect()}
    found = np.array([got[f]["coefficient"] for f in [*effects.EFFECT_FEATURES, "intercept"]])
    assert np.allclose(found, want, rtol=1e-6, atol=1e-8)
    assert math.isclose(got["beds"]["percent"], 100 * math.expm1(got["beds"]["coefficient"]))


def test_dependent_features_have_no_effects(spark):
    df = spark.createDataFrame([(float(k), 2.0 * k + 1, 1.0, k ** 2.0) for k in range(9)], "a double, b double, c double, y double")
    assert effects.least_squares(df, ["a", "b"], "y") is effects.least_squares(df, ["a", "c"], "y") is effects.least_squares(df.limit(0), ["a"], "y") is None
    assert effects.least_squares(df, ["a"], "b") == pytest.approx({"a": 2, "intercept": 1})


def test_tables_without_rows(spark, data, tmp_path):
    """Jobs that only count or sum also take tables without rows."""
    for name in ("listings", "score_listings", "cleaned_listings"):
        spark.read.parquet(os.path.join(data, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    empty = str(tmp_path)
    assert cleaned_listings(spark, empty).isEmpty()
    for job in (snapshots.latest_listing_snapshot_job, encoding.score_matrix_job, encoding.leak_free_training_matrix_job, modeling.neighbourhood_tier_scoring_job):
        assert job(spark, empty).count() == 0
    assert {r["coefficient"] for r in effects.adjusted_price_effects_job(spark, empty).collect()} == {None}
    assert {r["distance"] for r in drift.score_drift_report_job(spark, empty).collect()} <= {None}
