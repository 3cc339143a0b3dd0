"""Stored layouts and summaries that answer lookups, and the reports that watch sensors and stations."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.operators import level_shifts, traffic
from airgrid.plans import stages, summaries
from airgrid.plans import traffic as traffic_plans
from airgrid.sources.sinks import materialize
from airgrid.sources.tables import read_table, table_path
from airgrid.streaming import jobs


def test_lookups_by_day_and_by_district_skip_most_files(spark, medium_dir, tmp_path):
    store = str(tmp_path / "hours")
    tiles = traffic_plans.traffic_hours_layout(spark, medium_dir, store=store).collect()
    located = materialize(stages.located_hours(spark, medium_dir), "located")
    stored = spark.read.parquet(store)
    assert stored.columns == located.columns and stored.exceptAll(located).isEmpty() and located.exceptAll(stored).isEmpty()
    rows = [t.rows for t in tiles]
    assert len(tiles) <= 64 and sum(rows) == located.count() and max(rows) <= 2 * sum(rows) / len(rows)
    for column in ("fecha", "distrito"):
        values = [r[0] for r in located.select(column).distinct().collect()]
        read = [sum(t[f"first_{column}"] <= v <= t[f"last_{column}"] for t in tiles) for v in values]
        assert len(values) >= 10 and sum(read) / len(read) <= len(tiles) / 3


def test_few_rows_and_one_large_district_day(spark, tmp_path):
    schema = "identif string, fecha date, hora int, distrito bigint, intensidad double"
    from airgrid.sources.sinks import write_tiles

    rows = spark.range(9000).select(
        F.col("id").cast("string").alias("identif"), F.lit(dt.date(2013, 1, 1)).alias("fecha"), (F.col("id") % 24).cast("int").alias("hora"),
        F.lit(1).cast("bigint").alias("distrito"), F.lit(1.0).alias("intensidad"))
    order = ("hora", "identif")
    sizes = spark.read.parquet(write_tiles(rows, str(tmp_path / "one"), "fecha", "distrito", 9, order)).groupBy(F.col("_metadata.file_name")).count().collect()
    assert len(sizes) == 9 and max(r["count"] for r in sizes) <= 2000
    assert spark.read.schema(schema).parquet(write_tiles(rows.limit(0), str(tmp_path / "none"), "fecha", "distrito", 9, order)).count() == 0
    assert spark.read.parquet(write_tiles(rows.limit(2), str(tmp_path / "two"), "fecha", "distrito", 9, order)).count() == 2


def test_merged_summaries_stay_near_the_exact_ranks(spark, medium_dir, tmp_path):
    store = summaries.store_daily_summaries(spark, medium_dir, str(tmp_path / "days"))
    exact = {}
    hours = stages.located_hours(spark, medium_dir).selectExpr("distrito", "fecha", "'intensidad' AS measure", "intensidad AS value")
    air = stages.station_hours(spark, medium_dir).where("distrito IS NOT NULL").selectExpr("distrito", "fecha", "stack(4, 'no2', no2, 'pm25', pm25, 'nox', nox, 'o3', o3) AS (measure, value)")
    for r in hours.unionByName(air).where("value IS NOT NULL AND fecha BETWEEN '2013-01-03' AND '2013-01-06'").collect():
        exact.setdefault((r.distrito, r.measure), []).append(r.value)
    got = summaries.stored_percentiles(spark, store, "2013-01-03", "2013-01-06").collect()
    assert {(r.distrito, r.measure): r.n for r in got} == {k: len(v) for k, v in exact.items()}
    for r in got:
        values = np.sort(exact[r.distrito, r.measure])
        for p in (50, 95, 99):
            low, high = np.searchsorted(values, r[f"p{p}"], "left"), np.searchsorted(values, r[f"p{p}"], "right")
            slack = max(1, len(values) / 100)
            assert low - slack <= p / 100 * len(values) <= high + slack
        assert values[0] <= r.p50 <= r.p95 <= r.p99 <= values[-1]
    before = {r.name for r in spark.read.parquet(store).select(F.col("_metadata.file_name").alias("name")).distinct().collect()}
    summaries.store_daily_summaries(spark, medium_dir, store, ("2013-01-05", "2013-01-05"))
    after = spark.read.parquet(store).select("fecha", F.col("_metadata.file_name").alias("name")).distinct().collect()
    assert {str(r.fecha) for r in after if r.name not in before} == {"2013-01-05"}


def silences(heard: dict, min_hours: int) -> set:
    latest, found = max(t for hours in heard.values() for t in hours), set()
    for sensor, hours in heard.items():
        quiet = [t for t in range(min(hours), latest + 1) if t not in hours]
        for _, run in itertools.groupby(enumerate(quiet), lambda p: p[1] - p[0]):
            run = [t for _, t in run]
            if len(run) >= min_hours:
                found.add((sensor, dt.date(1970, 1, 1) + dt.timedelta(days=run[0] // 24), run[0] % 24, len(run), run[-1] < max(hours)))
    return found


def test_silences_are_the_same_for_any_split_and_after_a_restart(spark, small_dir, tmp_path):
    readings = read_table(spark, small_dir, "traffic_readings")
    heard: dict = {}
    for r in traffic.sensor_hours(readings).collect():
        heard.setdefault(r.identif, set()).add((r.fecha - dt.date(1970, 1, 1)).days * 24 + r.hora)
    want = silences(heard, 3)
    assert want and set(map(tuple, jobs.stream_silent_sensors(spark, small_dir).collect())) == want
    # The second part arrives after the first run has ended; the files mix all hours.
    folder, store = str(tmp_path / "parts"), str(tmp_path / "store")
    parts = [readings.where(F.pmod(F.xxhash64("identif", "fecha"), F.lit(2)) == i) for i in range(2)]
    parts[0].repartition(3).write.parquet(table_path(folder, "traffic_readings"))
    first = set(map(tuple, jobs.stream_silent_sensors(spark, folder, store=store).collect()))
    parts[1].repartition(2).write.mode("append").parquet(table_path(folder, "traffic_readings"))
    assert first != want == set(map(tuple, jobs.stream_silent_sensors(spark, folder, store=store).collect()))


def plain_cut(x: np.ndarray, penalty: float) -> tuple[float, int]:
    """Least cost over all ways to cut a short series, and the fewest segments that reach it."""
    found = []
    for cuts in itertools.product((0, 1), repeat=len(x) - 1):
        parts = np.split(x, np.flatnonzero(cuts) + 1)
        found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(parts) - 1), 9), len(parts)))
    return min(found)


@pytest.mark.parametrize("seed", range(6))
def test_cuts_match_a_search_over_all_of_them(seed):
    draw = np.random.default_rng(seed)
    x = np.round(np.repeat(draw.normal(size=3) * 3, 3) + draw.normal(size=9) * (seed > 0), 2)
    for penalty in (0.0, 0.5, 3.0, 50.0):
        starts = level_shifts.cut_points(x, penalty)
        parts = np.split(x, starts[1:])
        assert (round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(parts) - 1), 9), len(parts)) == plain_cut(x, penalty)


def test_a_planted_shift_is_found_and_steady_stations_have_none(spark):
    """Three stations share the city's ups and downs; one reads 20 higher from day 15 on."""
    draw, rows = np.random.default_rng(4), []
    for day in range(30):
        city = 50 + 30 * float(draw.random())
        for s in range(3):
            level = city + float(draw.normal()) + (20 if s == 1 and day >= 15 else 0)
            rows += [(f"28079{s:03}", 8, dt.date(2013, 1, 1) + dt.timedelta(days=day), h, level, "V") for h in range(1, 19 if day else 18)]
    readings = spark.createDataFrame(rows, "station string, pollutant int, fecha date, hora int, value double, flag string")
    got = level_shifts.level_segments(level_shifts.relative_levels(readings), 6.0).orderBy("station", "segment").collect()
    moved = [r for r in got if r.station == "28079001"]
    assert [(r.segment, r.first_fecha.day, r.last_fecha.day, r.days) for r in moved] == [(1, 2, 15, 14), (2, 16, 30, 15)]
    assert moved[0]["shift"] is None and abs(moved[1]["shift"] - 20) < 2
    assert level_shifts.level_segments(level_shifts.relative_levels(readings.where("station = '28079000'"))).count() == 0
    steady = level_shifts.level_segments(level_shifts.relative_levels(readings.where("station <> '28079001'")), 6.0)
    assert steady.count() == 2
