"""Nearest rows against all pairs."""

from __future__ import annotations

import math
import random

from rentwise.operators.nearest import nearest_rows


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2))


def test_nearest_rows_equal_all_pairs(spark):
    """A crowded city, a crowd at one point, rows on both sides of the date line and at the pole, and a rare kind."""
    draw = random.Random(5)
    near = lambda lat, lon, spread, n: [(lat + draw.gauss(0, spread), lon + draw.gauss(0, spread)) for _ in range(n)]
    points = near(51.5, -0.1, 0.05, 300) + [(51.6, -0.2)] * 60 + near(10, 179.99, 0.001, 8) + near(10, -179.99, 0.001, 8) + [(90.0, 0.0), (89.9, 170.0), (-90.0, 5.0)]
    rows = [(k, lat, lon, "home" if k % 50 else "tent") for k, (lat, lon) in enumerate(draw.sample(points, len(points)))]
    asked = near(51.5, -0.1, 0.1, 40) + [(51.6, -0.2), (10.0, 180.0), (89.95, -10.0), (0.0, 0.0)]
    places = [(k, lat, lon, kind) for k, (lat, lon) in enumerate(asked) for kind in ("home", "tent", "boat", None)]
    schema = "id long, latitude double, longitude double, kind string"
    found = nearest_rows(spark.createDataFrame(places + places[:3], schema), spark.createDataFrame([*rows, (-1, None, 0.0, "home")], schema), ["kind"], 10).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault((r["place"]["id"], r["place"]["kind"]), []).append((round(r["km"], 6), r["row"]["id"]))
    want = {}
    for k, lat, lon, kind in places:
        ranked = sorted((round(km((lat, lon), row[1:3]), 6), row[0]) for row in rows if row[3] == kind)
        if ranked:
            want[k, kind] = ranked[:10]
    assert got == want


def test_no_rows_or_places(spark):
    schema = "id long, latitude double, longitude double, kind string"
    none, one = spark.createDataFrame([], schema), spark.createDataFrame([(1, 0.0, 0.0, "home")], schema)
    assert nearest_rows(one, none, ["kind"], 3).count() == nearest_rows(none, one, ["kind"], 3).count() == 0
