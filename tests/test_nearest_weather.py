"""Weather of the nearest station with a record, against a search over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.operators.nearest import nearest, unit_vector
from airgrid.plans import features, stages, weather
from airgrid.sources.tables import read_table

from conftest import write_tables


def km(a: tuple, b: tuple) -> float:
    """Great-circle distance by the haversine formula; positions in degrees."""
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_point_anywhere_on_the_sphere(spark):
    """Dense and lonely points, the poles and both sides of the date line; one period has a single far point, one none."""
    draw = np.random.default_rng(11)
    others = [(f"o{i}", i % 3, float(draw.uniform(-90, 90)), float(draw.uniform(-180, 180))) for i in range(150)]
    others += [(f"near{i}", 0, 40 + float(draw.normal()) / 10, -3.7 + float(draw.normal()) / 10) for i in range(100)]
    others += [("twin b", 1, 10.0, 10.0), ("twin a", 1, 10.0, 10.0), ("alone", 5, -40.0, 176.0), ("nowhere", 0, None, 1.0)]
    spots = [(40.0, -3.7), (90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -179.99), (10.0, 10.01), (40.0, -3.7), (None, 1.0)]
    points = [(f"p{i}", t, *spot) for i, spot in enumerate(spots) for t in (0, 1, 5, 9)]
    frame = lambda rows: spark.createDataFrame(rows, "id string, fecha int, lat double, lon double").select("id", "fecha", unit_vector(F.col("lat"), F.col("lon")).alias("position"))
    got = {(r.id, r.fecha): (r.nearest, r.km) for r in nearest(frame(points), frame(others)).collect()}
    want = {}
    for i, t, lat, lon in points:
        found = [(km((lat, lon), (la, lo)), o) for o, u, la, lo in others if u == t and la is not None] if lat is not None else []
        if found:
            want[i, t] = min(found)
    assert {k: v[0] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][0], abs=1e-6) for k in want)
    assert nearest(frame(points), frame(others).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_missing_days_take_the_nearest_record(spark, request, folder):
    data = request.getfixturevalue(folder)
    daily = {(r.indicativo, r.fecha): tuple(r)[2:] for r in stages.daily_weather(spark, data).collect()}
    place = {}
    for r in read_table(spark, data, "weather_stations").collect():
        parts = [re.fullmatch(rf"(\d\d)([0-5]\d)([0-5]\d)([{ends}])", text or "") for text, ends in ((r.latitud, "NS"), (r.longitud, "EW"))]
        if all(parts):
            place[r.indicativo] = tuple((-1 if m[4] in "SW" else 1) * (int(m[1]) + int(m[2]) / 60 + int(m[3]) / 3600) for m in parts)
    rows = weather.nearest_weather_days(spark, data).collect()
    served = {(r.distrito, r.identificador) for r in read_table(spark, data, "district_weather_station").collect()}
    assert len(rows) == 14 * len(served)
    moved = 0
    for r in rows:
        own = next(s for d, s in served if d == r.distrito)
        if (own, r.fecha) in daily:
            want = (0.0, own)
        else:
            near = [(km(place[own], place[s]), s) for s, day in daily if day == r.fecha and s in place] if own in place else []
            want = min(near) if near else (None, None)
            moved += bool(near)
        assert (r.indicativo, r.distance_km) == (want[1], want[0] and pytest.approx(want[0], abs=1e-6))
        assert tuple(r)[4:] == daily.get((r.indicativo, r.fecha), (None,) * 6)
    assert moved


def test_feature_rows_keep_their_weather(spark, small_dir, tmp_path):
    own, near = (features.build_feature_table(spark, small_dir, str(tmp_path / w), weather=w) for w in ("own", "nearest"))
    assert own.count() == near.count()
    assert near.where("altitud IS NULL").count() < own.where("altitud IS NULL").count()
    with pytest.raises(ValueError):
        features.build_feature_table(spark, small_dir, weather="far")


def test_a_redelivered_file_replaces_its_own_hours(spark, tmp_path):
    """The second version of the late file lacks an hour of another month that the first one had."""
    from test_golden_example import build

    folder = build(spark, str(tmp_path / "first"))
    tables = {name: [tuple(r) for r in read_table(spark, folder, name).collect()] for name in (
        "traffic_readings", "traffic_sensors", "air_lines", "air_stations", "source_files", "weather_responses", "district_weather_station")}
    plain = tables["traffic_readings"]
    reading = lambda time: ("PM1", time, "URB", 5.0, 0.0, 0, 0.0, "N", 15, "late.csv")
    store, sums = str(tmp_path / "features"), str(tmp_path / "sums")
    features.build_feature_table(spark, folder, store, sums=sums)
    for i, times in enumerate((["2013-01-06 02:00:00", "2012-12-30 05:00:00"], ["2013-01-06 03:00:00"])):
        tables["traffic_readings"] = plain + [reading(t) for t in times]
        new = write_tables(spark, str(tmp_path / f"new{i}"), tables)
        features.update_features_for_new_files(spark, new, store, ["late.csv"], sums)
        got = sorted(map(str, features.read_features(spark, store).collect()))
        assert got == sorted(map(str, features.build_feature_table(spark, new).collect()))
    assert spark.read.parquet(f"{sums}/traffic").where("archivo = 'late.csv'").select("fecha").distinct().first()[0] == dt.date(2013, 1, 6)
