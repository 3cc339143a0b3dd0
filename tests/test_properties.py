"""Properties of the plan rewrites: they give the same rows as the direct forms."""

from __future__ import annotations

from pyspark.sql import functions as F

from airgrid.operators import air, features, traffic
from airgrid.plans import stages
from airgrid.sources.tables import read_table

from conftest import assert_same_rows


def test_aligning_by_aggregation_equals_full_joins_on_unique_keys(spark, small_dir):
    readings = stages.air_readings(spark, small_dir)
    # One reading per station, pollutant and hour, as the join form requires.
    unique = readings.groupBy("station", "pollutant", "fecha", "hora").agg(F.max("value").alias("value"))
    stations = read_table(spark, small_dir, "air_stations")
    per_pollutant = {
        name: unique.where(F.col("pollutant") == code).drop("pollutant")
        for code, name in ((8, "no2"), (9, "pm25"), (12, "nox"), (14, "o3"))
    }
    joined = air.align_by_full_joins(per_pollutant, stations)
    pivoted = air.station_hours(unique.withColumn("flag", F.lit("V")), stations)
    assert_same_rows(joined, pivoted.columns, [tuple(r) for r in pivoted.collect()])


def test_aggregating_before_the_join_equals_joining_first(spark, small_dir):
    located = stages.located_hours(spark, small_dir)
    station_hours = stages.station_hours(spark, small_dir).where(F.col("distrito").isNotNull())
    keys = ["fecha", "hora", "distrito"]
    pairs = located.join(station_hours, keys)
    direct = pairs.groupBy(*keys).agg(
        F.round(F.avg("intensidad")).cast("int").alias("intensidad"),
        F.max("no2").alias("max_no2"),
        F.round(F.avg("no2")).cast("int").alias("avg_no2"),
    )
    ours = features.district_hour_pollution(
        stages.traffic_district_hours(spark, small_dir), stages.air_district_hours(spark, small_dir)
    )
    assert_same_rows(ours.select(*keys, "intensidad", "max_no2", "avg_no2"), direct.columns, [tuple(r) for r in direct.collect()])


def test_district_hours_of_sensor_days_equal_those_of_sensor_hours(spark):
    """The readings are made up, many of them faulty on purpose."""
    nan = float("nan")
    times = ["2013-01-05 00:00:00", "2013-01-05T00:15:00", "2013-01-05 09:00:00", "2013-01-05 23:45:00", "2013-01-06 23:00:00"]
    bad = ["2013-01-32 09:00:00", "2013-01-05 24:00:00", "2013-01-05 9:00:00", "2013-01-05", "05/01/2013 09:00", "2013-01-05 +9:00", "", None]
    rows = [(s, t, float(10 * i + j), "N") for i, s in enumerate(["TC1", "TC1", "TC2", "7", " 7", "TC9"]) for j, t in enumerate(times + bad)]
    rows += [("TC1", times[2], nan, "N"), ("TC2", times[3], None, "N"), ("TC3", times[4], None, "N"), ("TC3", times[0], nan, "N")]
    rows += [("TC2", times[0], 99.0, e) for e in ("E", "n", None)]
    readings = spark.createDataFrame(rows, "identif string, fecha string, intensidad double, error string")
    sensors = spark.createDataFrame(
        [(1, "TC1", 1), (1, "TC1", 1), (2, "TC2", 1), (2, "TC2", 2), (3, "TC3", 3), (7, "TC7", 2), (9, "TC9", None)],
        "id bigint, cod_cent string, distrito bigint",
    )
    hourly = traffic.district_hour(traffic.locate(traffic.sensor_hours(readings), sensors))
    daily = traffic.district_hour_of_days(traffic.sensor_days(readings), sensors)
    want = [tuple(r) for r in hourly.collect()]
    assert len(want) == 8  # four hours in each of two districts
    assert daily.dtypes == hourly.dtypes
    assert_same_rows(daily, hourly.columns, want)


def test_feature_table_does_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [tuple(r) for r in stages.feature_rows(spark, small_dir).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = stages.feature_rows(spark, small_dir)
        assert_same_rows(many, many.columns, few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_each_air_line_gives_24_hourly_rows(spark, small_dir):
    days = stages.air_day_rows(spark, small_dir).where(F.col("pollutant").isin(8, 9, 12, 14))
    assert stages.air_readings(spark, small_dir).count() == 24 * days.count()
