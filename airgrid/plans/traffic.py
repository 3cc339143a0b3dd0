"""Traffic jobs: ingest, locate, district means and sensor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.operators import analysis, traffic
from airgrid.plans import stages
from airgrid.session import new_work_dir
from airgrid.sources.sinks import materialize, read_stored, replace_partitions, write_partitioned, write_tiles
from airgrid.sources.tables import read_table


def ingest_traffic_files(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Valid traffic rows to per-sensor hourly sums, stored with one replaceable partition per file period.

    A rerun replaces every period in the manifest, also one that has no valid
    rows any more.  Output: ``periodo, identif, fecha, hora, hora_label,
    intensidad``, read back from the store.
    """
    path = store or new_work_dir(spark, "traffic_hours")
    files = read_table(spark, data_dir, "source_files")
    hours = traffic.sensor_hours_by_period(read_table(spark, data_dir, "traffic_readings"), files)
    if store is None:
        write_partitioned(hours, path, "periodo", balance=False)
    else:
        replace_partitions(hours, path, "periodo", [r[0] for r in files.select("periodo").distinct().collect()], balance=False)
    return read_stored(hours, path).select("periodo", "identif", "fecha", "hora", "hora_label", "intensidad")


def locate_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.located_hours(spark, data_dir)


def traffic_hours_layout(spark: SparkSession, data_dir: str, files: int = 64, store: str | None = None) -> DataFrame:
    """Store the located traffic hours for lookups by day and by district, and list the stored files.

    Output: ``file, rows, first_fecha, last_fecha, first_distrito, last_distrito``.
    Filters on either column skip the files whose range lies outside.
    """
    path = store or new_work_dir(spark, "located_hours")
    write_tiles(stages.located_hours(spark, data_dir), path, "fecha", "distrito", files, ("hora", "identif", "intensidad"))
    ranges = [f(c).alias(f"{end}_{c}") for c in ("fecha", "distrito") for end, f in (("first", F.min), ("last", F.max))]
    found = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("name")).agg(F.count("*").alias("rows"), *ranges)
    numbered = found.withColumn("file", F.row_number().over(Window.orderBy("name")))  # one row per file
    return numbered.select("file", "rows", "first_fecha", "last_fecha", "first_distrito", "last_distrito")


def unlocated_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.unlocated(stages.sensor_hours(spark, data_dir), read_table(spark, data_dir, "traffic_sensors"))


def sensor_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.lookup_key_list(read_table(spark, data_dir, "traffic_sensors"))


def located_traffic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.located_count(stages.located_hours(spark, data_dir))


def traffic_district_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.district_day(stages.located_hours(spark, data_dir))


def traffic_district_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.traffic_district_hours(spark, data_dir)


def sensor_reporting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.reporting_report(read_table(spark, data_dir, "traffic_readings"))


def late_traffic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.late_readings(read_table(spark, data_dir, "traffic_readings"), read_table(spark, data_dir, "source_files"))


def traffic_sensor_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.peak_hour(stages.sensor_hours(spark, data_dir))


def district_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.traffic_share(stages.traffic_district_hours(spark, data_dir))


def sensor_intensity_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Sensor hours far from the sensor's usual level for that hour of day; the hours are stored once for both uses."""
    return traffic.intensity_anomalies(materialize(stages.sensor_hours(spark, data_dir), "sensor_hours"), threshold)


def approx_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.distinct_sensors(stages.located_hours(spark, data_dir))


def approx_intensity_median_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.median_intensity_by_hour(stages.sensor_hours(spark, data_dir))


def sensor_district_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor codes and ids that the location lookup places in more than one district."""
    return traffic.district_conflicts(read_table(spark, data_dir, "traffic_sensors"))
