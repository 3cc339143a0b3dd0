"""Nearest-neighbour search on the sphere.

Positions are unit vectors, whose straight-line distance grows with the
great-circle distance and knows no date line or poles.  Space is cut into cubes:
a point's neighbours within one side length lie in its own cube or the 26 around
it, so an equi-join on the cube finds them.  Points without a neighbour that near
try again with larger cubes, which by then hold few candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.sinks import materialize

EARTH_RADIUS_KM = 6371.0
FIRST_REACH_KM = 50.0
WIDEN_BY = 4


def degrees(text: Column, hemispheres: str) -> Column:
    """Degrees from ``DDMMSS`` and a hemisphere letter, negative in the second hemisphere; NULL if unreadable."""
    part = lambda start: F.substring(text, start, 2).try_cast("int")
    size = part(1) + part(3) / 60 + part(5) / 3600
    readable = text.rlike(f"^[0-9]{{2}}([0-5][0-9]){{2}}[{hemispheres}]$")
    return F.when(readable, F.when(text.endswith(hemispheres[1]), -size).otherwise(size))


def unit_vector(latitude: Column, longitude: Column) -> Column:
    """The position as an array of x, y and z; NULL if either angle is."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.when(lat.isNotNull() & lon.isNotNull(), F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))


def _cube(position: str, side: float, step: Column | None = None) -> Column:
    places = [F.floor(F.get(position, F.lit(i)) / side) + (0 if step is None else step[i]) for i in range(3)]
    return F.array(*places)


def nearest(points: DataFrame, others: DataFrame, period: str = "fecha") -> DataFrame:
    """For each point the nearest of the ``others`` of its period: ``id, <period>, nearest, km``.

    Both tables hold ``id``, the period and ``position``, a unit vector.  At
    equal distance the least id wins.  Points without a position, or in a
    period without others, have no row.
    """
    left = materialize(points.where("position IS NOT NULL").select("id", period, "position").distinct(), "nearest_left")
    others = materialize(others.where("position IS NOT NULL").select(F.col("id").alias("other"), period, F.col("position").alias("place")), "nearest_others")
    steps = F.array(*[F.array(*map(F.lit, (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    gap = F.sqrt(sum((F.get("position", F.lit(i)) - F.get("place", F.lit(i))) ** 2 for i in range(3)))
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("best.gap") / 2, F.lit(1.0)))
    side, found = 2 * math.sin(FIRST_REACH_KM / EARTH_RADIUS_KM / 2), []
    while not left.isEmpty():
        around = left.select("*", F.explode(steps).alias("step")).select("id", period, "position", _cube("position", side, F.col("step")).alias("cube"))
        near = around.join(broadcast_if_small(others.withColumn("cube", _cube("place", side))), [period, "cube"])
        best = near.groupBy("id", period).agg(F.min(F.struct(gap.alias("gap"), "other")).alias("best"))
        # A nearer point could lie outside the cubes unless the distance is within a side.
        sure = materialize(best.where(F.col("best.gap") <= side), "nearest_found")
        found.append(sure.select("id", period, F.col("best.other").alias("nearest"), km.alias("km")))
        if side >= 2:  # the cubes covered the whole sphere
            break
        left = materialize(left.join(sure.select("id", period), ["id", period], "left_anti"), "nearest_left")
        side *= WIDEN_BY
    if not found:
        return left.select("id", period, F.col("id").alias("nearest"), F.lit(0.0).alias("km"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows
