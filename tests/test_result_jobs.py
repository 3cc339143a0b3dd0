"""Jobs over results and deliveries, on rows whose answer is worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrid.operators import air, analysis, forecast
from airgrid.plans import audit, features, training, weather
from airgrid.plans.views import sql_over_views
from airgrid.sources.schemas import SOURCE_FILES
from airgrid.sources.tables import read_table
from airgrid.streaming import jobs

from conftest import assert_same_rows, write_tables
from test_golden_example import build

DAY = dt.date(2013, 1, 6)
READINGS = "station string, pollutant int, fecha date, hora int, value double, flag string"


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_quality_index_grades_hours_and_the_last_day_of_pm25(spark):
    pm25 = [("s", 9, dt.date(2013, 1, 5), h, 30.0, "V") for h in range(7, 25)]  # 18 valid hours
    rows = [
        *pm25, ("s", 8, DAY, 1, 40.0, "V"), ("s", 14, DAY, 1, 101.0, "V"), ("s", 8, DAY, 2, 0.0, "N"), ("s", 8, DAY, 7, 341.0, "V"),
    ]
    stations = spark.createDataFrame([("s", 5)], "identif string, distrito bigint")
    out = air.quality_index(spark.createDataFrame(rows, READINGS), stations).where(F.col("fecha") == DAY)
    assert rows_of(out, "hora") == [
        ("s", DAY, 1, 5, 1, 3, 4, 4, "pm25"),
        ("s", DAY, 2, 5, None, None, 4, 4, "pm25"),
        ("s", DAY, 7, 5, 6, None, None, 6, "no2"),  # only 17 PM2.5 hours are left in the window
    ]


def test_delivery_gaps_join_neighbouring_days(spark):
    days = [("s", 8, dt.date(2013, 1, d)) for d in (2, 2, 5)] + [("t", 8, dt.date(2012, 1, 1)), ("s", 99, DAY)]
    out = air.delivery_gaps(spark.createDataFrame(days, "station string, pollutant int, fecha date"), "2013-01-01", "2013-01-05")
    assert rows_of(out, "station", "start_fecha") == [
        ("s", 8, dt.date(2013, 1, 1), 1, 24), ("s", 8, dt.date(2013, 1, 3), 1, 48), ("t", 8, dt.date(2013, 1, 1), 1, 120),
    ]


def test_exposure_hours_need_both_no2_and_traffic_and_share_ranks(spark):
    later = dt.date(2013, 1, 7)
    rows = [(DAY, 1, 1, 10, 250.0), (DAY, 2, 1, 30, 250.0), (DAY, 3, 1, 30, 200.0), (DAY, 4, 1, 10, None), (later, 1, 1, 20, 10.0),
            (DAY, 1, 2, 10, 300.0)]
    pollution = spark.createDataFrame(rows, "fecha date, hora int, distrito bigint, intensidad int, max_no2 double")
    assert rows_of(analysis.exposure_hours(pollution), "distrito", "fecha") == [
        (1, DAY, 1, 250.0, 20.0, 1), (1, later, 0, None, 20.0, 2), (2, DAY, 0, None, 10.0, 2),
    ]


def test_invalid_readings_as_zero_or_null(spark, scratch_dir):
    folder = build(spark, scratch_dir)
    assert features.build_feature_table(spark, folder).first().avg_no2 == 20
    assert features.build_feature_table(spark, folder, invalid="null").first().avg_no2 == 40
    effect = {r.pollutant: tuple(r)[2:] for r in features.invalid_masking_effect(spark, folder).collect()}
    assert effect["no2"] == (20.0, 40.0, 20.0, 0)
    assert effect["nox"] == (70.0, 70.0, 0.0, 0)
    assert effect["o3"] == (None, None, None, 0)
    with pytest.raises(ValueError):
        features.build_feature_table(spark, folder, invalid="drop")


def test_forecast_uses_only_earlier_days(spark):
    peaks = [(d, dt.date(2013, 1, 1) + dt.timedelta(days=k), 50.0 + 10 * d + 7 * (k * d % 5)) for d in range(4) for k in range(10)]
    schema = "distrito bigint, fecha date, actual double"
    before = forecast.next_day_peaks(spark.createDataFrame(peaks, schema), "2013-01-07")
    changed = [(d, f, 9999.0 if f >= dt.date(2013, 1, 9) else v) for d, f, v in peaks]
    after = forecast.next_day_peaks(spark.createDataFrame(changed, schema), "2013-01-07")
    first_two = F.col("fecha") <= dt.date(2013, 1, 9)
    keep = ["distrito", "fecha", "previous", "predicted"]
    assert rows_of(before.where(first_two).select(keep), *keep) == rows_of(after.where(first_two).select(keep), *keep)
    assert before.count() == 12 and before.where("predicted IS NULL OR predicted < 0").count() == 0


def test_sql_names_leave_session_views_alone(spark):
    spark.range(3).createOrReplaceTempView("features")
    df = spark.createDataFrame([(1, "a;{b}")], "id bigint, t string")
    out = sql_over_views(spark, {"features": df}, "WITH x AS (SELECT * FROM features) SELECT t FROM x WHERE t LIKE '%{b}' -- note\n;")
    assert rows_of(out, "t") == [("a;{b}",)]
    assert spark.table("features").count() == 3
    spark.catalog.dropTempView("features")


def test_stage_counts_match_the_jobs(spark, small_dir):
    counts = {r.stage: r.rows for r in audit.stage_row_counts(spark, small_dir).collect()}
    assert len(counts) == 12
    assert counts["features"] == features.build_feature_table(spark, small_dir).count()
    assert counts["complete"] == features.complete_cases(spark, small_dir).count()
    assert counts["training"] == training.build_training_export(spark, small_dir).count()
    assert counts["traffic_readings"] == read_table(spark, small_dir, "traffic_readings").count()


def test_reports_read_a_stored_table(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/features"
    features.build_feature_table(spark, small_dir, table)
    for report in (features.monthly_district_report, features.first_district_hours, features.feature_point_lookup):
        computed, stored = report(spark, small_dir), report(spark, small_dir, table=table)
        assert_same_rows(stored, computed.columns, [tuple(r) for r in computed.collect()])


def test_new_files_update_the_stored_features(spark, scratch_dir):
    folder = build(spark, f"{scratch_dir}/old")
    store, sums = f"{scratch_dir}/features", f"{scratch_dir}/sums"
    built = rows_of(features.build_feature_table(spark, folder, store, sums=sums), "hora")
    assert built == rows_of(features.build_feature_table(spark, folder), "hora")
    tables = {name: [tuple(r) for r in read_table(spark, folder, name).collect()] for name in (
        "traffic_readings", "traffic_sensors", "air_lines", "air_stations", "source_files", "weather_responses", "district_weather_station")}
    late = ("PM1", "2013-01-06 02:00:00", "URB", 5.0, 0.0, 0, 0.0, "N", 15, "late.csv")
    nan = ("PM1", "2013-01-06 01:45:00", "URB", float("nan"), 0.0, 0, 0.0, "N", 15, "late.csv")
    tables["traffic_readings"] += [late, nan]
    tables["source_files"].append(("late.csv", "trafico", "02-2013", ";", True, None))
    new = write_tables(spark, f"{scratch_dir}/new", tables)
    changes = features.update_features_for_new_files(spark, new, store, ["late.csv"], sums)
    assert rows_of(changes, "hora") == [(DAY, 1, 1, "changed", 1501, 40.0, 20), (DAY, 2, 1, "added", 5, 10.0, 10)]
    want = rows_of(features.build_feature_table(spark, new), "hora")
    assert rows_of(features.read_features(spark, store), "hora") == want
    assert features.update_features_for_new_files(spark, new, store, ["late.csv"], sums).count() == 0
    assert features.update_features_for_new_files(spark, new, store, ["none.csv"], sums).count() == 0


def test_weather_store_without_repeats(spark, tmp_path):
    line = '{"indicativo":"W1","fecha":"2013-01-06","tmax":"12,4","altitud":"664","other":"x"}'
    lines = [line, line, line.replace("12,4", "12,5"), line.replace("W1", "W2"), line.replace("01-06", "02-31")]
    (tmp_path / "part-0.txt").write_text("\n".join(lines) + "\n")
    got = rows_of(weather.read_weather_store(spark, str(tmp_path)).select("indicativo", "tmax", "altitud", "copies", "conflict"), "indicativo", "tmax")
    assert got == [("W1", 12.4, 664, 2, True), ("W1", 12.5, 664, 1, True), ("W2", 12.4, 664, 1, False)]


def test_air_lines_ahead_of_their_manifest_row_are_kept(spark, scratch_dir):
    folder = build(spark, scratch_dir)
    files = [tuple(r) for r in read_table(spark, folder, "source_files").collect()]
    traffic_only = spark.createDataFrame(files[:1], SOURCE_FILES)
    all_files = spark.createDataFrame(files, SOURCE_FILES)
    store = f"{scratch_dir}/store"
    traffic_only.write.mode("overwrite").parquet(f"{folder}/source_files.parquet")
    assert jobs.stream_district_hour_pollution(spark, folder, store).count() == 0
    all_files.write.mode("overwrite").parquet(f"{folder}/source_files.parquet")
    first = jobs.stream_district_hour_pollution(spark, folder, store).where("hora = 1").collect()
    assert [tuple(r) for r in first] == [(DAY, 1, 1, 40.0, 20.0)]


def test_streams_without_rows_give_empty_tables(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, {})
    for job in (jobs.stream_traffic_hourly, jobs.stream_district_hour_pollution, jobs.stream_weather_latest):
        assert job(spark, folder).count() == 0
