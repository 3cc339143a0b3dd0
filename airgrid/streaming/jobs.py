"""Incremental versions of the hourly aggregates, as Structured Streaming queries.

Each stream reads the files that land in an input table's location and writes
what every micro-batch adds to a ``ChangelogTable``.  Each batch is aggregated on
its own, and the partial sums, maxima and latest values of all batches are
combined on reading.  No stream keeps state, however long it runs, and there is no
watermark, so a reading that arrives late, in any order, still counts.  Restarting
a query from its checkpoint neither loses nor double counts rows.

The jobs run with ``availableNow``: they process every file present, then
stop, which suits scheduled runs; ``start_*`` functions return the running
query for continuous use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airgrid.operators import traffic, weather
from airgrid.operators.joins import broadcast_if_small
from airgrid.session import new_work_dir
from airgrid.sources import air_lines
from airgrid.sources.tables import read_table, stream_table
from airgrid.streaming.changelog import ChangelogTable

TRAFFIC_KEY = ["identif", "fecha", "hora"]
STATION_HOUR_KEY = ["archivo", "is_csv", "station", "fecha", "hora"]
WEATHER_KEY = ["indicativo", "fecha"]


def _start(
    rows: DataFrame, table: ChangelogTable, checkpoint: str, available_now: bool,
    per_batch: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    stream = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = stream.foreachBatch(table.writer(per_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


# ---------------------------------------------------------------- traffic


def traffic_hourly_table(store: str) -> ChangelogTable:
    return ChangelogTable(
        f"{store}/table", TRAFFIC_KEY, "identif string, fecha date, hora int, intensidad double", F.sum
    )


def start_traffic_hourly(
    spark: SparkSession, data_dir: str, store: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Per-sensor hourly intensity sums, kept current as traffic files arrive."""
    readings = stream_table(spark, data_dir, "traffic_readings", max_files_per_trigger)
    return _start(readings, traffic_hourly_table(store), f"{store}/checkpoint", available_now, traffic.sensor_hours)


def stream_traffic_hourly(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the traffic stream over the files present and return the current hourly sums."""
    root = store or new_work_dir(spark, "stream_traffic_hourly")
    _run(start_traffic_hourly(spark, data_dir, root))
    return traffic_hourly_table(root).current(spark).select("identif", "fecha", "hora", "intensidad")


def heard_hours_table(store: str) -> ChangelogTable:
    return ChangelogTable(f"{store}/table", TRAFFIC_KEY, "identif string, fecha date, hora int, batches int", F.sum)


def start_heard_hours(
    spark: SparkSession, data_dir: str, store: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """The hours in which each sensor sent a valid reading, kept current as traffic files arrive.

    ``silent_sensors`` over the current table tells at any time who is silent
    now.  Late readings add their hour, which shortens or splits a silence that
    was reported before.
    """
    heard = lambda batch: traffic.sensor_hours(batch).select(*TRAFFIC_KEY, F.lit(1).alias("batches"))
    readings = stream_table(spark, data_dir, "traffic_readings", max_files_per_trigger)
    return _start(readings, heard_hours_table(store), f"{store}/checkpoint", available_now, heard)


def stream_silent_sensors(spark: SparkSession, data_dir: str, min_hours: int = 3, store: str | None = None) -> DataFrame:
    """Run the traffic stream over the files present and return every silence of at least ``min_hours`` hours."""
    root = store or new_work_dir(spark, "stream_silent_sensors")
    _run(start_heard_hours(spark, data_dir, root))
    return traffic.silent_sensors(heard_hours_table(root).current(spark), min_hours)


# ---------------------------------------------------------------- air


def station_no2_table(store: str) -> ChangelogTable:
    schema = "archivo string, is_csv boolean, station string, fecha date, hora int, no2 double"
    return ChangelogTable(f"{store}/table", STATION_HOUR_KEY, schema, F.max)


def station_no2(lines: DataFrame) -> DataFrame:
    """Largest NO2 per file, layout and station hour; a line with a comma is read in both layouts."""
    layouts = F.when(F.col("linea").contains(","), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    days = air_lines.parse_air_lines(lines.withColumn("is_csv", F.explode(layouts)))
    days = days.where(~F.col("is_header") & F.col("fecha").isNotNull())
    return (
        air_lines.hourly_readings(days, keep=("archivo", "is_csv"))
        .groupBy(*STATION_HOUR_KEY)
        .agg(F.max(F.when(F.col("pollutant") == 8, F.col("value"))).alias("no2"))
    )


def start_station_no2(
    spark: SparkSession, data_dir: str, store: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Largest NO2 per file and station hour, kept current as air-quality lines arrive.

    The stream needs neither the manifest nor the station list: ``located_no2``
    decides on reading which files load, and in which layout.  Lines that arrive
    before their manifest row are thus never lost.
    Station hours of the other three pollutants are kept too (with a NULL NO2),
    so the district hours present match the batch alignment.
    """
    lines = stream_table(spark, data_dir, "air_lines", max_files_per_trigger)
    return _start(lines, station_no2_table(store), f"{store}/checkpoint", available_now, station_no2)


def located_no2(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Largest NO2 per station hour over the files that load by now, with the station's district."""
    is_csv = F.coalesce(F.col("separador") == ",", F.lit(False)).alias("is_csv")
    files = read_table(spark, data_dir, "source_files").where(air_lines.file_loads()).select("archivo", is_csv)
    stations = read_table(spark, data_dir, "air_stations").where(F.col("distrito").isNotNull())
    return (
        station_no2_table(store).current(spark)
        .join(broadcast_if_small(files), ["archivo", "is_csv"])
        .groupBy("station", "fecha", "hora")
        .agg(F.max("no2").alias("no2"))
        .join(stations.select(F.col("identif").alias("station"), "distrito"), "station")
    )


def district_no2(station_hours: DataFrame) -> DataFrame:
    """District-hour peak and mean NO2 from station-hour values."""
    return station_hours.groupBy("fecha", "hora", "distrito").agg(
        F.max("no2").alias("max_no2"), F.avg("no2").alias("mean_no2")
    )


def stream_district_hour_pollution(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the air stream over the lines present and return district-hour peak and mean NO2."""
    root = store or new_work_dir(spark, "stream_district_hour_pollution")
    _run(start_station_no2(spark, data_dir, root))
    return district_no2(located_no2(spark, data_dir, root))


# ---------------------------------------------------------------- weather


def weather_latest_table(store: str) -> ChangelogTable:
    schema = f"indicativo string, fecha date, latest struct<solicitado: timestamp_ntz, outcome: string>, day {weather.STORED_DAY}"
    return ChangelogTable(f"{store}/table", WEATHER_KEY, schema, F.max)


def weather_outcomes(responses: DataFrame) -> DataFrame:
    """The latest outcome and the latest ``ok`` record per station and day, each with the time of its request."""
    asked = F.col("solicitado")
    ok = (F.col("outcome") == "ok") & asked.isNotNull()
    return weather.triage(responses).groupBy("indicativo", "fecha").agg(
        F.max(F.when(asked.isNotNull(), F.struct("solicitado", "outcome"))).alias("latest"),
        F.max(F.when(ok, F.struct("solicitado", *weather.record_values("record")))).alias("day"),
    )


def start_weather_latest(
    spark: SparkSession, data_dir: str, store: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Latest outcome and latest ``ok`` record per station and day, kept current as responses arrive."""
    responses = stream_table(spark, data_dir, "weather_responses", max_files_per_trigger)
    return _start(responses, weather_latest_table(store), f"{store}/checkpoint", available_now, weather_outcomes)


def latest_weather(spark: SparkSession, store: str) -> DataFrame:
    """The stream's current table: ``indicativo, fecha, outcome`` and the values of the latest ``ok`` record."""
    values = [F.col(f"day.{c}").alias(c) for c in ("tmax", "tmed", "tmin", "velmedia", "prec")]
    return weather_latest_table(store).current(spark).select("indicativo", "fecha", F.col("latest.outcome").alias("outcome"), *values)


def stream_weather_latest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the weather stream over the responses present and return the upserted table."""
    root = store or new_work_dir(spark, "stream_weather_latest")
    _run(start_weather_latest(spark, data_dir, root))
    return latest_weather(spark, root)
