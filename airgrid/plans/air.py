"""Air-quality jobs: ingest, align, daily statistics and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import air, analysis, level_shifts, regression
from airgrid.plans import stages
from airgrid.session import new_work_dir
from airgrid.sources import air_lines
from airgrid.sources.schemas import AIR_LAST_EXCLUDED_YEAR
from airgrid.sources.sinks import write_partitioned
from airgrid.sources.tables import read_table

READING_COLUMNS = ["station", "pollutant", "fecha", "hora", "value", "flag"]
READING_SCHEMA = "station string, pollutant int, fecha date, hora int, value double, flag string"


def store_air_long(readings: DataFrame, path: str) -> str:
    """Store hourly readings partitioned by pollutant and hour; a rerun replaces the partitions it writes."""
    return write_partitioned(readings, path, "pollutant", "hora")


def read_air_long(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(READING_SCHEMA).parquet(path).select(*READING_COLUMNS)


def ingest_air_files(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Parse air lines of files after 2012 into masked hourly readings of NO2, PM2.5, NOx and O3.

    The readings are stored partitioned by pollutant and hour (``store``, by
    default a fresh folder of the work root) and returned from the store.
    """
    path = store or new_work_dir(spark, "air_long")
    store_air_long(stages.air_readings(spark, data_dir), path)
    return read_air_long(spark, path)


def air_long_partitioned_layout(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored layout of the hourly readings: one row per pollutant and hour partition with its row count.

    Rerunning the ingest into the same store replaces its partitions, so the
    counts do not grow.
    """
    stored = ingest_air_files(spark, data_dir, store)
    return stored.groupBy("pollutant", "hora").agg(
        F.count("*").alias("rows"),
        F.count_distinct("station").alias("stations"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )


def air_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.station_hours(spark, data_dir)


def air_daily_max_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.daily_max_mean(air_lines.with_day_values(stages.air_day_rows(spark, data_dir)))


def scan_source_manifest(spark: SparkSession, data_dir: str, last_excluded_year: int = AIR_LAST_EXCLUDED_YEAR) -> DataFrame:
    """Which delivered files load, their layout and their line counts."""
    files = read_table(spark, data_dir, "source_files")
    air_counts = read_table(spark, data_dir, "air_lines").groupBy("archivo").agg(F.count("*").alias("air_n"))
    traffic_counts = read_table(spark, data_dir, "traffic_readings").groupBy("archivo").agg(F.count("*").alias("traffic_n"))
    is_air = F.col("tipo") == "aire"
    layout = (
        F.when(F.col("tipo") == "trafico", F.lit("traffic_csv"))
        .when(is_air & (F.col("separador") == ","), F.lit("csv"))
        .when(is_air, F.lit("fixed"))
    )
    lines = F.when(is_air, F.col("air_n")).when(F.col("tipo") == "trafico", F.col("traffic_n"))
    return (
        files.join(air_counts, "archivo", "left")
        .join(traffic_counts, "archivo", "left")
        .select(
            "archivo", "tipo", "periodo", layout.alias("layout"), air_lines.file_loads(last_excluded_year).alias("loads"),
            F.coalesce(lines, F.lit(0)).cast("bigint").alias("lines"),
        )
    )


def invalid_air_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.invalid_lines(read_table(spark, data_dir, "air_lines"), read_table(spark, data_dir, "source_files"))


def duplicate_air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.duplicate_days(stages.air_day_rows(spark, data_dir))


def station_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.validity_report(stages.air_readings(spark, data_dir))


def longest_invalid_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.longest_invalid_run(stages.air_readings(spark, data_dir))


def o3_daily_max_8h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.o3_daily_max_8h_mean(stages.air_readings(spark, data_dir))


def pm25_daily_means(spark: SparkSession, data_dir: str, limit: float = 25.0) -> DataFrame:
    return air.pm25_daily_means(stages.air_readings(spark, data_dir), limit)


def no2_hourly_exceedances(spark: SparkSession, data_dir: str, limit: float = 200.0) -> DataFrame:
    return air.no2_exceedances(stages.air_readings(spark, data_dir), limit)


def pollutant_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stages.station_hours(spark, data_dir).where(F.col("distrito").isNotNull())
    return regression.pairwise_correlation(rows, "distrito")


def approx_no2_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.no2_percentiles(stages.station_hours(spark, data_dir))


def air_pollutant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollutant code delivered in the loading air files: volume, coverage and validity, with its name and unit."""
    return air.pollutant_summary(stages.air_day_rows(spark, data_dir), read_table(spark, data_dir, "pollutant_codes"))


def air_quality_index_hours(spark: SparkSession, data_dir: str, limits: dict[str, tuple[float, ...]] = air.INDEX_LIMITS) -> DataFrame:
    """Hourly air quality index per station, with the pollutant that sets it."""
    return air.quality_index(stages.air_readings(spark, data_dir), read_table(spark, data_dir, "air_stations"), limits)


def station_hour_gaps(spark: SparkSession, data_dir: str, start: str = "2012-12-28", end: str = "2013-01-10") -> DataFrame:
    """Hours without any delivered line per station and pollutant, as runs; files of every year count as delivered."""
    lines, files = read_table(spark, data_dir, "air_lines"), read_table(spark, data_dir, "source_files")
    return air.delivery_gaps(air_lines.day_rows(lines, files, last_excluded_year=None), start, end)


def station_level_shifts(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """When each station's level moved against the other stations of its city, per pollutant."""
    return level_shifts.level_segments(level_shifts.relative_levels(stages.air_readings(spark, data_dir)), factor)
