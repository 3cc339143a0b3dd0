"""The shared stages of the jobs, each built from a data folder.

A data folder holds the input tables as ``<table>.parquet``.  Every function
here returns a lazy DataFrame; nothing runs until a job writes or returns it,
and Catalyst prunes the columns each job does not use down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import air, features, traffic, weather
from airgrid.sources import air_lines
from airgrid.sources.tables import read_table

# First and last day of a date range, both included, as yyyy-MM-dd; None for all days.
Days = tuple[str, str] | None


def traffic_readings(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    readings = read_table(spark, data_dir, "traffic_readings")
    return readings if days is None else traffic.readings_between(readings, *days)


def sensor_hours(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    return traffic.sensor_hours(traffic_readings(spark, data_dir, days))


def located_hours(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    return traffic.locate(sensor_hours(spark, data_dir, days), read_table(spark, data_dir, "traffic_sensors"))


def traffic_district_hours(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    days_of_sensors = traffic.sensor_days(traffic_readings(spark, data_dir, days))
    return traffic.district_hour_of_days(days_of_sensors, read_table(spark, data_dir, "traffic_sensors"))


def air_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_lines.day_rows(read_table(spark, data_dir, "air_lines"), read_table(spark, data_dir, "source_files"))


def air_readings(spark: SparkSession, data_dir: str, invalid: str = "zero") -> DataFrame:
    return air_lines.hourly_readings(air_day_rows(spark, data_dir), invalid=invalid)


def station_hours(spark: SparkSession, data_dir: str, invalid: str = "zero") -> DataFrame:
    return air.station_hours(air_readings(spark, data_dir, invalid), read_table(spark, data_dir, "air_stations"))


def air_district_hours(spark: SparkSession, data_dir: str, invalid: str = "zero") -> DataFrame:
    return features.district_hour_air(station_hours(spark, data_dir, invalid))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.daily_weather(read_table(spark, data_dir, "weather_responses"))


def weather_district_days(spark: SparkSession, data_dir: str, source: str = "own") -> DataFrame:
    """Daily weather per district, of its ``own`` station or of the ``nearest`` one with a record that day."""
    daily, mapping = daily_weather(spark, data_dir), read_table(spark, data_dir, "district_weather_station")
    if source == "own":
        return weather.district_days(daily, mapping)
    if source != "nearest":
        raise ValueError(f"weather must be 'own' or 'nearest', not {source!r}")
    first, last = (d and d.isoformat() for d in daily.agg(F.min("fecha"), F.max("fecha")).first())
    return weather.nearest_district_days(daily, mapping, read_table(spark, data_dir, "weather_stations"), first, last)


def feature_rows(
    spark: SparkSession, data_dir: str, align: str = "label", invalid: str = "zero", days: Days = None, weather_source: str = "own"
) -> DataFrame:
    """The feature table, computed from the raw tables (not stored).

    ``days`` (first and last day, inclusive) limits the table to those days; the
    limit reaches the scan of the traffic readings, the largest feed.
    """
    rows = features.feature_table(
        traffic_district_hours(spark, data_dir, days),
        air_district_hours(spark, data_dir, invalid),
        weather_district_days(spark, data_dir, weather_source),
        align=align,
    )
    return rows if days is None else rows.where(F.col("fecha").between(*[F.lit(d).cast("date") for d in days]))
