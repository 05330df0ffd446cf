"""Profiling, cleaning and encoding queries that have no SQL statement, checked against plain pandas.

Each expected result is computed row by row in pandas straight from the definition of the
query, over the whole test tables (the regular sample and the one with nulls, repeated rows
and repeated keys), and compared key by key with what the Spark query returns.
"""

from __future__ import annotations

import bisect
import math
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentwise.plans import analysis, encoding, modeling, profiling

FOLDERS = ["sf0.01", "odd"]
TIERS = ["顶级", "高级", "大众", "廉价"]
PLAIN_DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")


def table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"))


def numeric_columns(tbl: pa.Table, skip: tuple[str, ...] = ("id",)) -> list[str]:
    return [f.name for f in tbl.schema
            if (pa.types.is_integer(f.type) or pa.types.is_floating(f.type)) and f.name not in skip]


def string_columns(tbl: pa.Table) -> list[str]:
    return [f.name for f in tbl.schema if pa.types.is_string(f.type) or pa.types.is_large_string(f.type)]


def non_null(pdf: pd.DataFrame, column: str) -> pd.Series:
    return pdf[column].dropna().astype(float)


def adjusted_skew(values: np.ndarray) -> float | None:
    n = len(values)
    if n < 3:
        return None
    centred = values - values.mean()
    m2 = (centred ** 2).mean()
    if m2 == 0:
        return 0.0
    g = (centred ** 3).mean() / m2 ** 1.5
    return g * math.sqrt(n * (n - 1)) / (n - 2)


def parse_price(text):
    if text is None:
        return None
    t = text.replace("$", "").replace(",", "").strip()
    return float(t) if PLAIN_DECIMAL.match(t) else None


def price_tiers(prices: pd.Series) -> pd.Series:
    q1, q2, q3 = prices.dropna().quantile([0.25, 0.5, 0.75])

    def tier(p):
        if p is None or p != p:
            return TIERS[3]
        return TIERS[0] if p >= q3 else TIERS[1] if p >= q2 else TIERS[2] if p >= q1 else TIERS[3]
    return prices.map(tier)


def first_appearances(values) -> list:
    seen: list = []
    for v in values:
        if v is not None and v not in seen:
            seen.append(v)
    return seen


def same(a, b) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or (isinstance(b, float) and math.isnan(b))
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float, np.number)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches(got_df, expected: dict, key: list[str], columns: list[str]) -> None:
    got = {}
    for _, r in got_df.toPandas().iterrows():
        got[tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]] = r
    assert set(got) == set(expected)
    for k, want in expected.items():
        for c in columns:
            assert same(want[c], got[k][c]), (k, c, want[c], got[k][c])


@pytest.fixture(scope="module", params=FOLDERS)
def data(request, data_root):
    d = os.path.join(data_root, request.param)
    raw, cleaned = table(d, "listings"), table(d, "cleaned_listings")
    return d, raw, raw.to_pandas(), cleaned, cleaned.to_pandas()


def test_missing_value_report(spark, data):
    d, raw, rdf, _, _ = data
    expected = {c: dict(nulls=int(rdf[c].isna().sum()), share=rdf[c].isna().sum() / len(rdf))
                for c in raw.column_names if raw.column(c).null_count > 0}
    assert_matches(profiling.missing_value_report(spark, d), expected, ["column_name"], ["nulls", "share"])


def test_schema_level_reports(spark, data):
    d, raw, _, cleaned, cdf = data
    numeric = {c: dict(position=i + 1) for i, c in enumerate(numeric_columns(raw, skip=()))}
    assert_matches(profiling.select_numeric_columns(spark, d), numeric, ["column_name"], ["position"])
    empty = {c: {} for c in raw.column_names if raw.column(c).null_count == len(raw)}
    assert_matches(profiling.all_null_columns(spark, d), empty, ["column_name"], [])
    shape = {c: dict(position=i + 1, non_null=len(raw) - raw.column(c).null_count, table_rows=len(raw))
             for i, c in enumerate(raw.column_names)}
    assert_matches(profiling.schema_profile(spark, d), shape, ["column_name"],
                   ["position", "non_null", "table_rows"])
    narrow = {}
    for c in string_columns(cleaned):
        k = cdf[c].dropna().nunique()
        if k < 100:
            narrow[c] = dict(distinct_values=k)
    assert_matches(profiling.detect_categorical_columns(spark, d), narrow, ["column_name"], ["distinct_values"])


def test_numeric_describe(spark, data):
    d, _, _, cleaned, cdf = data
    expected = {}
    for c in numeric_columns(cleaned, skip=()):
        v = non_null(cdf, c)
        n = len(v)
        expected[c] = dict(count=n, mean=v.mean() if n else None, std=v.std(ddof=1) if n >= 2 else None,
                           min=v.min() if n else None, p25=v.quantile(0.25) if n else None,
                           p50=v.quantile(0.5) if n else None, p75=v.quantile(0.75) if n else None,
                           max=v.max() if n else None)
    assert_matches(profiling.numeric_describe(spark, d), expected, ["column_name"],
                   ["count", "mean", "std", "min", "p25", "p50", "p75", "max"])


def test_text_describe(spark, data):
    d, raw, rdf, _, _ = data
    expected = {}
    for c in string_columns(raw):
        v = rdf[c].dropna()
        if len(v):
            counts = v.value_counts()
            top = min(counts[counts == counts.max()].index)
            expected[c] = dict(count=len(v), unique=v.nunique(), top=top, freq=int(counts.max()))
        else:
            expected[c] = dict(count=0, unique=0, top=None, freq=None)
    assert_matches(profiling.text_describe(spark, d), expected, ["column_name"], ["count", "unique", "top", "freq"])


def test_skew_profile_and_top_skewed(spark, data):
    d, raw, rdf, _, _ = data
    skews = {c: adjusted_skew(non_null(rdf, c).values) for c in numeric_columns(raw)}
    with_price = dict(skews, price=adjusted_skew(rdf["price"].map(parse_price).dropna().astype(float).values))
    order = sorted(with_price, key=lambda c: (with_price[c] is None, -(with_price[c] or 0.0), c))
    expected = {c: dict(skew=with_price[c], rank=i + 1) for i, c in enumerate(order)}
    assert_matches(profiling.skew_profile(spark, d), expected, ["column_name"], ["skew", "rank"])
    top = sorted((c for c in skews if skews[c] is not None), key=lambda c: (-skews[c], c))[:5]
    expected = {i + 1: dict(column_name=c, skew=skews[c]) for i, c in enumerate(top)}
    assert_matches(profiling.top_skewed_columns(spark, d), expected, ["rank"], ["column_name", "skew"])


def test_first_appearance_label_codes(spark, data):
    d, _, rdf, _, _ = data
    v = rdf["host_response_time"]
    expected = {x: dict(code=i, rows=int((v == x).sum())) for i, x in enumerate(first_appearances(v))}
    if v.isna().any():
        expected[None] = dict(code=-1, rows=int(v.isna().sum()))
    assert_matches(encoding.first_appearance_label_codes(spark, d), expected, ["host_response_time"],
                   ["code", "rows"])


def test_one_hot_vocabulary(spark, data):
    d, _, _, _, cdf = data
    rooms = cdf["room_type"]
    expected = {("plain", x): dict(output_column="room_type_" + x, ones=int((rooms == x).sum()))
                for x in rooms.dropna().unique()}
    as_text = rooms.map(lambda x: "nan" if x is None else x)
    counts = as_text.value_counts()
    merged = as_text.map(lambda x: "Other" if counts[x] < 10 else x)
    for x in merged.unique():
        expected[("rare_merged", x)] = dict(output_column="room_type_" + x, ones=int((merged == x).sum()))
    assert_matches(encoding.one_hot_vocabulary(spark, d), expected, ["variant", "level"], ["output_column", "ones"])


def test_tier_neighbourhood_members(spark, data):
    d, _, rdf, _, _ = data
    tiers = price_tiers(rdf["price"].map(parse_price))
    got = {r.tier: r for r in analysis.tier_neighbourhood_members(spark, d).collect()}
    assert set(got) == set(TIERS)
    for t in TIERS:
        members = rdf.loc[tiers == t, "neighbourhood_cleansed"]
        assert got[t].neighbourhoods == members.dropna().nunique()
        assert list(got[t].first_five) == first_appearances(members)[:5]


def test_price_box_stats(spark, data):
    d, _, rdf, _, _ = data
    prices = rdf["price"].map(parse_price)
    since_year = pd.to_datetime(rdf["host_since"], errors="coerce").dt.year
    groupings = [
        ("tier", price_tiers(prices)),
        ("washer", rdf["amenities"].map(lambda a: "1" if a is not None and "Washer" in a else "0")),
        ("host_type", since_year.map(lambda y: "老房东" if y == y and 2026 - y >= 5 else "新房东")),
    ]
    expected = {}
    for name, groups in groupings:
        for g in groups.unique():
            v = prices[groups == g].dropna().astype(float)
            if not len(v):
                continue
            q1, median, q3 = v.quantile([0.25, 0.5, 0.75])
            spread = q3 - q1
            low, high = v[v >= q1 - 1.5 * spread].min(), v[v <= q3 + 1.5 * spread].max()
            expected[(name, str(g))] = dict(q1=q1, median=median, q3=q3, whisker_low=low, whisker_high=high,
                                            outliers=int(((v < low) | (v > high)).sum()))
    assert_matches(analysis.price_box_stats(spark, d), expected, ["grouping", "group"],
                   ["q1", "median", "q3", "whisker_low", "whisker_high", "outliers"])


def test_approximate_price_quartiles_within_rank_error(spark, data):
    d, _, rdf, _, _ = data
    prices = sorted(p for p in rdf["price"].map(parse_price) if p is not None and p == p)
    n = len(prices)
    got = analysis.approximate_price_quartiles(spark, d).first()
    assert got.n == n
    for p, value in [(0.25, got.q1), (0.5, got.q2), (0.75, got.q3)]:
        first, last = bisect.bisect_left(prices, value), bisect.bisect_right(prices, value)
        assert last > first, value
        assert any(abs(rank - p * n) <= 0.01 * n for rank in range(first + 1, last + 1)), (p, value)


def test_approximate_category_screen_within_five_percent(spark, data):
    d, raw, rdf, _, _ = data
    got = {r.column_name: r for r in profiling.approximate_category_screen(spark, d).collect()}
    assert set(got) == set(string_columns(raw))
    for c, r in got.items():
        exact = rdf[c].dropna().nunique()
        assert abs(r.estimate - exact) <= 0.05 * exact, (c, r.estimate, exact)
        assert r.wide == (r.estimate >= 200)


def test_split_share_on_ten_thousand_rows(spark, data_root):
    sides = modeling.train_valid_split(spark, os.path.join(data_root, "sf0.1"))
    n = sides.count()
    assert n >= 10_000
    assert abs(sides.where("side = 'valid'").count() / n - 0.2) <= 0.01
