"""Streams give the batch result whatever the batch split, and restart from their checkpoint exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F

from airgrid.operators import traffic, weather
from airgrid.sources.tables import read_table
from airgrid.streaming import jobs

from conftest import assert_same_rows, write_tables


def _land(df, landing: str, name: str) -> None:
    """Deliver ``df`` as new files in the table's landing folder."""
    df.coalesce(1).write.mode("append").option("compression", "snappy").parquet(f"{landing}/{name}.parquet")


def test_traffic_stream_restarts_without_loss_or_double_count(spark, medium_dir, scratch_dir):
    readings = read_table(spark, medium_dir, "traffic_readings")
    # Rows arrive in three deliveries, in no particular time order.
    slices = [readings.where(F.abs(F.hash("identif", "fecha")) % 3 == k) for k in range(3)]
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    _land(slices[0], landing, "traffic_readings")
    jobs.start_traffic_hourly(spark, landing, store, max_files_per_trigger=1).awaitTermination()
    # Compacting between runs must not change the result.
    assert jobs.traffic_hourly_table(store).compact(spark) is not None
    _land(slices[1], landing, "traffic_readings")
    _land(slices[2], landing, "traffic_readings")
    jobs.start_traffic_hourly(spark, landing, store, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    jobs.start_traffic_hourly(spark, landing, store).awaitTermination()
    got = jobs.traffic_hourly_table(store).current(spark).select("identif", "fecha", "hora", "intensidad")
    want = traffic.sensor_hours(readings)
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_weather_stream_keeps_latest_per_station_day(spark, odd_dir, scratch_dir):
    responses = read_table(spark, odd_dir, "weather_responses")
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    # Later requests arrive first: the latest request still wins.
    _land(responses.where(F.col("solicitado") >= "2019-02-02 12:00:00"), landing, "weather_responses")
    jobs.start_weather_latest(spark, landing, store).awaitTermination()
    _land(responses.where(F.col("solicitado") < "2019-02-02 12:00:00"), landing, "weather_responses")
    jobs.start_weather_latest(spark, landing, store).awaitTermination()
    got = jobs.latest_weather(spark, store)
    latest = weather.latest_outcomes(responses)
    daily = weather.daily_weather(responses).drop("altitud")
    want = latest.join(daily, ["indicativo", "fecha"], "left")
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_air_stream_takes_the_layout_from_the_manifest(spark, scratch_dir):
    """A made-up fixed-width line with a decimal comma, delivered before its manifest row, and a CSV line."""
    fixed = "28079004" + "08" + "0802" + "130105" + "012,4V" + "00020V" * 23
    csv = ",".join(["28", "079", "004", "8", "8", "2", "2013", "1", "6", *["7", "V"] * 24])
    lines = [("fixed.txt", 1, fixed), ("comma.csv", 1, csv), ("unlisted.txt", 1, fixed)]
    station = ("28079004", "made-up station", 1, None, None, None, None)
    store = f"{scratch_dir}/store"
    write_tables(spark, scratch_dir, {"air_lines": lines})
    jobs.start_station_no2(spark, scratch_dir, store).awaitTermination()
    hours = jobs.station_no2_table(store).current(spark)
    read = {(r["archivo"], r["is_csv"]): r["n"] for r in hours.groupBy("archivo", "is_csv").agg(F.count("no2").alias("n")).collect()}
    assert read["fixed.txt", False] == 23 and read["comma.csv", True] == 24
    files = [("fixed.txt", "aire", "ene_2013", "", False, None), ("comma.csv", "aire", "ene_2013", ",", False, None)]
    later = write_tables(spark, f"{scratch_dir}/later", {"air_stations": [station], "source_files": files})
    located = jobs.located_no2(spark, later, store).groupBy(F.dayofmonth("fecha").alias("day")).agg(F.count("*"), F.count("no2"), F.max("no2"))
    assert sorted(tuple(r) for r in located.collect()) == [(5, 24, 23, 20.0), (6, 24, 24, 7.0)]
