"""Weather jobs: response triage, daily records, district days and request planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import weather
from airgrid.plans import stages
from airgrid.session import new_work_dir
from airgrid.sources.sinks import append_json_lines, write_parquet
from airgrid.sources.tables import read_table, read_weather_json_lines
from airgrid.streaming.changelog import ChangelogTable

DEFAULT_STATE = "VALMERA"
DEFAULT_GRID_START, DEFAULT_GRID_END = "2012-12-28", "2013-01-11"
DEFAULT_STUDY_START, DEFAULT_STUDY_END = "2012-12-28", "2013-01-10"


def weather_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.triage_report(read_table(spark, data_dir, "weather_responses"))


def ingest_weather_responses(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Parse stored responses into one daily record per station and day.

    The chosen records are appended as JSON lines to ``<store>/records`` and
    the daily table is written, overwriting, to ``<store>/daily``; the daily
    table is returned from the store.
    """
    root = store or new_work_dir(spark, "weather")
    chosen = weather.latest_ok_records(read_table(spark, data_dir, "weather_responses"))
    append_json_lines(chosen.select(F.to_json("record").alias("json")), f"{root}/records", "json")
    daily = chosen.select("indicativo", "fecha", *weather.record_values("record"))
    write_parquet(daily, f"{root}/daily")
    return spark.read.parquet(f"{root}/daily")


def append_weather_json_lines(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Append the first record of every ``ok`` response to a JSON-lines store, without deduplication.

    Returns the appended rows: ``indicativo, fecha, solicitado, record``.
    """
    path = store or new_work_dir(spark, "weather_json")
    rows = weather.ok_records(read_table(spark, data_dir, "weather_responses"))
    append_json_lines(rows, path, "record")
    return rows


def read_weather_store(spark: SparkSession, store: str) -> DataFrame:
    """The JSON-lines store of daily weather as a typed daily table; an empty store gives an empty table."""
    return weather.stored_days(read_weather_json_lines(spark, store))


def weather_district_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.weather_district_days(spark, data_dir)


def nearest_weather_days(spark: SparkSession, data_dir: str, start: str = DEFAULT_STUDY_START, end: str = DEFAULT_STUDY_END) -> DataFrame:
    """Weather of every district day, from the nearest station with a record where its own has none."""
    return weather.nearest_district_days(
        stages.daily_weather(spark, data_dir), read_table(spark, data_dir, "district_weather_station"),
        read_table(spark, data_dir, "weather_stations"), start, end,
    )


def selected_weather_stations(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return weather.select_stations(read_table(spark, data_dir, "weather_stations"), state)


def weather_request_grid(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE,
    start: str = DEFAULT_GRID_START, end: str = DEFAULT_GRID_END,
) -> DataFrame:
    stations = weather.select_stations(read_table(spark, data_dir, "weather_stations"), state)
    return weather.request_grid(stations, start, end)


def weather_request_backlog(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE,
    start: str = DEFAULT_GRID_START, end: str = DEFAULT_GRID_END,
) -> DataFrame:
    grid = weather_request_grid(spark, data_dir, state, start, end)
    return weather.request_backlog(grid, read_table(spark, data_dir, "weather_responses"))


def merge_weather_days(
    spark: SparkSession, data_dir: str, cutoff: str = "2019-02-02 12:00:00", store: str | None = None
) -> DataFrame:
    """Upsert the responses requested at or after ``cutoff`` into the stored daily table, and return the table.

    An empty store first gets the earlier responses.  Later runs read and write
    new responses only: pass the time of the last run as ``cutoff``.  A merge adds
    to the store and changes nothing in it, so one that fails leaves the table as it
    was, and one that is repeated has no effect.
    """
    root = store or new_work_dir(spark, "weather_merge")
    schema = f"indicativo string, fecha date, day {weather.STORED_DAY}"
    table = ChangelogTable(root, ["indicativo", "fecha"], schema, F.max)
    responses = read_table(spark, data_dir, "weather_responses")
    at = F.lit(cutoff).cast("timestamp_ntz")
    if table.is_empty(spark):
        table.append(weather.requested_days(responses.where(F.col("solicitado") < at)))
    table.append(weather.requested_days(responses.where(F.col("solicitado") >= at)))
    return table.current(spark).select("indicativo", "fecha", "day.*").drop("solicitado")


def weather_value_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.value_parse_failures(read_table(spark, data_dir, "weather_responses"))


def weather_station_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.month_summary(stages.daily_weather(spark, data_dir))


def missing_weather_days(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_STUDY_START, end: str = DEFAULT_STUDY_END
) -> DataFrame:
    """District days of the study period without weather, with the reason."""
    mapping = read_table(spark, data_dir, "district_weather_station")
    districts = (
        read_table(spark, data_dir, "traffic_sensors").select("distrito")
        .unionByName(read_table(spark, data_dir, "air_stations").select("distrito"))
        .unionByName(mapping.select("distrito"))
        .where(F.col("distrito").isNotNull())
    )
    return weather.missing_district_days(
        districts, mapping, stages.weather_district_days(spark, data_dir),
        read_table(spark, data_dir, "weather_responses"), start, end,
    )
