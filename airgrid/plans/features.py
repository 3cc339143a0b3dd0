"""Feature-table jobs: build, store, replace a month, and the reports over it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.columns import month_start
from airgrid.operators import air, analysis, features
from airgrid.operators.joins import broadcast_if_small
from airgrid.plans import file_sums, stages
from airgrid.session import new_work_dir
from airgrid.sources import air_lines
from airgrid.sources.sinks import materialize, replace_partitions, write_partitioned
from airgrid.sources.tables import read_table

FEATURE_COLUMNS = list(features.FEATURE_COLUMNS)
# Order of the rows in each stored file.  It keeps the date and district ranges of a row group
# narrow, so Parquet statistics can skip row groups for point and range lookups.
FILE_ORDER = ("fecha", "distrito", "hora")


def store_features(rows: DataFrame, path: str, replace_all: bool = False) -> str:
    """Write feature rows partitioned by month.

    Only the months present in ``rows`` are replaced unless ``replace_all``
    replaces the whole table.
    """
    return write_partitioned(rows.withColumn("month", month_start("fecha")), path, "month", replace_all=replace_all, sort_by=FILE_ORDER)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{features.FEATURE_SCHEMA}, month date").parquet(path).select(*FEATURE_COLUMNS)


def district_hour_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean traffic intensity and mean and peak NO2 per district and hour."""
    return features.district_hour_pollution(
        stages.traffic_district_hours(spark, data_dir), stages.air_district_hours(spark, data_dir)
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, store: str | None = None, align: str = "label", invalid: str = "zero",
    weather: str = "own", sums: str | None = None,
) -> DataFrame:
    """Run the whole chain from the raw tables and write the feature table as Parquet, overwriting.

    ``invalid`` says whether air readings flagged invalid count as ``zero`` or
    ``null``.  ``weather`` is that of a district's ``own`` station, or on days
    without a record there that of the ``nearest`` station with one.  With ``sums``, a new folder, the sums of each delivered file are
    stored there, from which ``update_features_for_new_files`` later updates the
    table.  Returns the table as stored.
    """
    path = store or new_work_dir(spark, "features")
    if sums is None:
        rows = stages.feature_rows(spark, data_dir, align, invalid, weather_source=weather)
    else:
        file_sums.store_sums(file_sums.sums_of_files(spark, data_dir, None, invalid), sums)
        rows = file_sums.feature_rows(spark, data_dir, file_sums.read_sums(spark, sums), align, weather=weather)
    store_features(rows, path, replace_all=True)
    return read_features(spark, path)


def _in_months(rows: DataFrame, months: list[datetime.date]) -> DataFrame:
    return rows.where(month_start("fecha").isin(months))


def _months_from_inputs(spark: SparkSession, data_dir: str, months: list[datetime.date]) -> DataFrame:
    """Feature rows of some months, computed from all inputs; other months' traffic is not read."""
    after = (max(months) + datetime.timedelta(days=31)).replace(day=1)
    days = (min(months).isoformat(), (after - datetime.timedelta(days=1)).isoformat())
    return _in_months(stages.feature_rows(spark, data_dir, days=days), months)


def replace_feature_period(
    spark: SparkSession, data_dir: str, month: str = "2013-01-01", store: str | None = None
) -> DataFrame:
    """Recompute one month of feature rows from all inputs and replace only that month in the store.

    Without ``store`` a fresh table is built first.  Rerunning, or running after
    a stop part way, leaves the same table, since the month's partition is
    replaced as a whole, also when the month has no rows any more.  Returns the
    new rows of the month.
    """
    path = store
    if path is None:
        path = new_work_dir(spark, "features")
        store_features(stages.feature_rows(spark, data_dir), path, replace_all=True)
    months = [datetime.date.fromisoformat(month)]
    rows = _months_from_inputs(spark, data_dir, months)
    replace_partitions(rows.withColumn("month", month_start("fecha")), path, "month", months, sort_by=FILE_ORDER)
    return _in_months(read_features(spark, path), months)


def update_features_for_new_files(
    spark: SparkSession, data_dir: str, store: str, new_files: list[str], sums: str,
    align: str = "label", invalid: str = "zero", weather: str = "own",
) -> DataFrame:
    """Bring the stored feature table up to date after ``new_files`` arrived, or changed, in the input tables.

    ``sums`` is the folder of file sums that ``build_feature_table`` stored along
    with the table.  Only the new files are read from the raw feeds; the hours
    that they touch, late ones included, are then recomputed from the sums of
    all files.  A file's own sums replace its earlier ones, so applying the same
    files again changes nothing, and since they are stored last, a rerun
    completes an update that stopped part way.  The options must be those that
    the table was built with.  Returns the rows that differ:
    ``fecha, hora, distrito, change`` (``added``, ``removed`` or ``changed``)
    with the new ``intensidad, max_no2, avg_no2``.
    """
    fresh = [materialize(part, "new_file_sums") for part in file_sums.sums_of_files(spark, data_dir, new_files, invalid)]
    hours = materialize(file_sums.touched_hours(spark, fresh, sums, new_files, align), "touched_hours")
    months = [r.month for r in hours.select(month_start("fecha").alias("month")).distinct().collect()]
    stored = _in_months(read_features(spark, store), months)
    if not months:
        return features.changed_rows(stored, stored)
    hours = broadcast_if_small(hours)
    parts = file_sums.other_sums(spark, fresh, sums, new_files)
    rows = materialize(file_sums.feature_rows(spark, data_dir, parts, align, months, weather).join(hours, ["fecha", "hora"], "left_semi"), "updated_features")
    changes = materialize(features.changed_rows(stored.join(hours, ["fecha", "hora"], "left_semi"), rows), "feature_changes")
    after = stored.join(hours, ["fecha", "hora"], "left_anti").unionByName(rows)
    replace_partitions(after.withColumn("month", month_start("fecha")), store, "month", months, sort_by=FILE_ORDER)
    file_sums.store_sums(fresh, sums, new_files)
    return changes


# Reports take ``table``, the path of a stored feature table; without one they compute the rows from the raw tables.


def _feature_rows(spark: SparkSession, data_dir: str, table: str | None) -> DataFrame:
    return read_features(spark, table) if table else stages.feature_rows(spark, data_dir)


def feature_point_lookup(
    spark: SparkSession, data_dir: str, fecha: str = "2013-01-07", distrito: int = 1, hora: int = 1, table: str | None = None
) -> DataFrame:
    rows = read_features(spark, table) if table else stages.feature_rows(spark, data_dir, days=(fecha, fecha))
    return features.point_lookup(rows, fecha, distrito, hora)


def first_district_hours(spark: SparkSession, data_dir: str, n: int = 20, table: str | None = None) -> DataFrame:
    return features.first_rows(_feature_rows(spark, data_dir, table), n)


def complete_cases(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return features.complete_cases(_feature_rows(spark, data_dir, table))


def feature_coverage_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, hours with traffic, with air readings, with both, and with weather.

    The traffic and air stages are stored once for the counts and the feature table.
    """
    traffic_hours = materialize(stages.traffic_district_hours(spark, data_dir), "district_traffic")
    station_hours = materialize(stages.station_hours(spark, data_dir), "station_hours")
    rows = features.feature_table(
        traffic_hours, features.district_hour_air(station_hours), stages.weather_district_days(spark, data_dir)
    )
    return analysis.feature_coverage(traffic_hours, station_hours, rows)


def monthly_district_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return analysis.monthly_district_report(_feature_rows(spark, data_dir, table))


def district_diurnal_no2_profile(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return analysis.diurnal_profile(_feature_rows(spark, data_dir, table))


def weekday_hour_no2_profile(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return analysis.weekday_hour_profile(_feature_rows(spark, data_dir, table))


def top_no2_district_hours(spark: SparkSession, data_dir: str, k: int = 10, table: str | None = None) -> DataFrame:
    return analysis.top_no2_hours(_feature_rows(spark, data_dir, table), k)


def rainy_vs_dry_no2(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return analysis.rainy_vs_dry(_feature_rows(spark, data_dir, table))


def wind_class_no2(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return analysis.wind_class_no2(_feature_rows(spark, data_dir, table))


def district_daily_no2_rank(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return analysis.daily_no2_rank(_feature_rows(spark, data_dir, table))


def district_exposure_hours(spark: SparkSession, data_dir: str, limit: float = 200.0) -> DataFrame:
    """District days ranked by the hours with NO2 above ``limit`` and more traffic than the district's median."""
    return analysis.exposure_hours(district_hour_pollution(spark, data_dir), limit)


def invalid_masking_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far invalid readings counted as zero pull down each district's pollutant means.

    Both tables start from the same stored traffic hours and parsed air lines.
    """
    traffic_hours = materialize(stages.traffic_district_hours(spark, data_dir), "district_traffic")
    days = materialize(stages.air_day_rows(spark, data_dir).select("station", "pollutant", "fecha", "fields"), "air_days")
    stations, weather_days = read_table(spark, data_dir, "air_stations"), stages.weather_district_days(spark, data_dir)

    def table(invalid: str) -> DataFrame:
        hours = air.station_hours(air_lines.hourly_readings(days, invalid=invalid), stations)
        return features.feature_table(traffic_hours, features.district_hour_air(hours), weather_days)

    zero, null = table("zero"), table("null")
    return analysis.masking_effect(zero, null)
