"""The nearest rows of one table to each row of another, by distance on the globe.

Places lie in a cube around the globe that is halved in all three directions
level by level, so neither the poles nor the date line need care. A row is
searched in the smallest cell around it that holds enough rows, which gives an upper
bound of the wanted distance, and then in all cells of that size which reach into
this distance. Both searches are equi-joins on cells, whose size follows the
density of the rows: a crowded city has small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions import km_between
from rentwise.functions.geo import EARTH_RADIUS_KM
from rentwise.sources.scratch import materialize

#: Halvings of the cube. The smallest cells are about 12 m wide.
LEVELS = 20
AXES = ("x", "y", "z")


def _position(lat: str = "latitude", lon: str = "longitude") -> dict[str, Column]:
    """Place in a cube of edge 1 around the globe; distances there are half of those on a globe of radius 1."""
    lat, lon = F.radians(lat), F.radians(lon)
    unit = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return {axis: (1 + c) / 2 for axis, c in zip(AXES, unit, strict=True)}


def _cell(place: Column, level: Column | None = None) -> Column:
    """Number along one axis of the cell that holds ``place``."""
    cells = F.pow(F.lit(2.0), F.lit(LEVELS) if level is None else level)
    return F.greatest(F.lit(0), F.least(F.floor(place * cells), cells.cast("long") - 1))


def _at_levels(df: DataFrame, levels: list[int]) -> DataFrame:
    """``df`` once per level, with its cell there."""
    return df.withColumn("level", F.explode(F.array(*map(F.lit, levels)))).withColumns({f"c{a}": _cell(F.col(a), F.col("level")) for a in AXES})


def _closest(cells: DataFrame, rows: DataFrame, like: list[str], key: str, k: int) -> DataFrame:
    """The ``k`` closest of the rows that lie in the ``cells`` of each place, ties by ``key``."""
    pairs = cells.join(rows, [*like, "level", *(f"c{a}" for a in AXES)])
    pairs = pairs.withColumn("km", km_between(F.col("latitude"), F.col("longitude"), F.col("row.latitude"), F.col("row.longitude")))
    order = Window.partitionBy("place").orderBy("km", F.col("row")[key])
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("place", "rank", "km", "row")


def nearest_rows(places: DataFrame, rows: DataFrame, like: list[str], k: int, key: str = "id") -> DataFrame:
    """For each distinct place the ``k`` nearest of the rows that are equal in ``like``: ``place``, ``rank``, ``km`` and ``row``.

    Both tables have ``latitude``, ``longitude`` and the columns ``like``; ``rows`` has a
    unique ``key``, and the smaller one comes first at equal distance. ``place`` and ``row`` are
    structs of all columns. A null in ``like`` or in a coordinate is near nothing.
    """
    located = lambda df, name: df.dropna(subset=["latitude", "longitude", *like]).withColumn(name, F.struct(*df.columns))
    # Of rows at one point, only the k with the smallest keys can be among anyone's nearest.
    first = Window.partitionBy(*like, "latitude", "longitude").orderBy(key)
    rows = located(rows, "row").withColumn("at_point", F.row_number().over(first)).where(F.col("at_point") <= k)
    rows = materialize(rows.select(*like, "row", *(c.alias(a) for a, c in _position().items())), "nearest-rows")
    places = located(places, "place").select(*like, "latitude", "longitude", "place", *(c.alias(a) for a, c in _position().items())).distinct()

    every = list(range(LEVELS + 1))
    cell = ["level", *(f"c{a}" for a in AXES)]
    counts = rows.groupBy(*like, *(_cell(F.col(a)).alias(a) for a in AXES)).agg(F.count("*").alias("n"))
    coarser = {f"c{a}": F.expr(f"shiftright({a}, {LEVELS} - level)") for a in AXES}
    counts = counts.withColumn("level", F.explode(F.array(*map(F.lit, every)))).withColumns(coarser).groupBy(*like, *cell).agg(F.sum("n").alias("n"))
    enough = _at_levels(places.select(*like, "place", *AXES), every).join(counts.where(F.col("n") >= k), [*like, *cell], "left_semi")
    levels = enough.groupBy("place").agg(F.max("level").alias("level"))
    # A place with too few rows like it anywhere looks at all of them, in the one cell of level 0.
    places = materialize(places.join(levels, "place", "left").fillna(0, ["level"]), "nearest-places")

    used = sorted(r["level"] for r in places.select("level").distinct().collect())
    if not used:
        used = [0]
    rows = _at_levels(rows, used).select(*like, *cell, "row")
    own = places.withColumns({f"c{a}": _cell(F.col(a), F.col("level")) for a in AXES})
    bounds = _closest(own, rows, like, key, k).where(F.col("rank") == k).select("place", F.col("km").alias("bound"))

    # The bound as a distance in the cube, a little wider so that rounding loses nothing.
    reach = F.coalesce(F.sin(F.col("bound") / (2 * EARTH_RADIUS_KM)) * (1 + 1e-9) + 1e-9, F.lit(0.0))
    near = places.join(bounds, "place", "left").withColumn("reach", reach)
    gaps, width = F.lit(0.0), F.pow(F.lit(2.0), -F.col("level"))
    for a in AXES:
        ends = (_cell(F.col(a) + sign * F.col("reach"), F.col("level")) for sign in (-1, 1))
        near = near.withColumn(f"c{a}", F.explode(F.sequence(*ends)))
        gaps += F.pow(F.greatest(F.lit(0.0), F.col(f"c{a}") * width - F.col(a), F.col(a) - (F.col(f"c{a}") + 1) * width), 2)
    return _closest(near.where(gaps <= F.pow("reach", 2)), rows, like, key, k)
