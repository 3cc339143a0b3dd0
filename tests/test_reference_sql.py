"""Every job with a reference SQL statement returns the same rows as DuckDB running that statement."""

from __future__ import annotations

import pytest

from airgrid.plans import air, air_sql, features, features_sql, modelling, traffic, traffic_sql, training, training_sql
from airgrid.plans import weather, weather_sql
from airgrid.streaming import jobs as streaming

from conftest import assert_same_rows, duckdb_rows

CASES = [
    (air.ingest_air_files, air_sql.INGEST_AIR_FILES_SQL),
    (air.air_station_hours, air_sql.AIR_STATION_HOURS_SQL),
    (air.air_daily_max_mean, air_sql.AIR_DAILY_MAX_MEAN_SQL),
    (air.scan_source_manifest, air_sql.SCAN_SOURCE_MANIFEST_SQL),
    (air.invalid_air_lines, air_sql.INVALID_AIR_LINES_SQL),
    (air.duplicate_air_days, air_sql.DUPLICATE_AIR_DAYS_SQL),
    (air.station_validity_report, air_sql.STATION_VALIDITY_REPORT_SQL),
    (air.longest_invalid_run, air_sql.LONGEST_INVALID_RUN_SQL),
    (air.o3_daily_max_8h_mean, air_sql.O3_DAILY_MAX_8H_MEAN_SQL),
    (air.pm25_daily_means, air_sql.PM25_DAILY_MEANS_SQL),
    (air.no2_hourly_exceedances, air_sql.NO2_HOURLY_EXCEEDANCES_SQL),
    (air.pollutant_cross_correlation, air_sql.POLLUTANT_CROSS_CORRELATION_SQL),
    (air.air_pollutant_summary, air_sql.AIR_POLLUTANT_SUMMARY_SQL),
    (traffic.ingest_traffic_files, traffic_sql.INGEST_TRAFFIC_FILES_SQL),
    (traffic.locate_traffic_hours, traffic_sql.LOCATE_TRAFFIC_HOURS_SQL),
    (traffic.unlocated_traffic_hours, traffic_sql.UNLOCATED_TRAFFIC_HOURS_SQL),
    (traffic.sensor_lookup_keys, traffic_sql.SENSOR_LOOKUP_KEYS_SQL),
    (traffic.located_traffic_count, traffic_sql.LOCATED_TRAFFIC_COUNT_SQL),
    (traffic.traffic_district_day, traffic_sql.TRAFFIC_DISTRICT_DAY_SQL),
    (traffic.traffic_district_hour, traffic_sql.TRAFFIC_DISTRICT_HOUR_SQL),
    (traffic.sensor_reporting_report, traffic_sql.SENSOR_REPORTING_REPORT_SQL),
    (traffic.late_traffic_readings, traffic_sql.LATE_TRAFFIC_READINGS_SQL),
    (traffic.traffic_sensor_peak_hour, traffic_sql.TRAFFIC_SENSOR_PEAK_HOUR_SQL),
    (traffic.district_traffic_share, traffic_sql.DISTRICT_TRAFFIC_SHARE_SQL),
    (traffic.sensor_intensity_anomalies, traffic_sql.SENSOR_INTENSITY_ANOMALIES_SQL),
    (traffic.sensor_district_conflicts, traffic_sql.SENSOR_DISTRICT_CONFLICTS_SQL),
    (weather.weather_response_triage, weather_sql.WEATHER_RESPONSE_TRIAGE_SQL),
    (weather.ingest_weather_responses, weather_sql.INGEST_WEATHER_RESPONSES_SQL),
    (weather.append_weather_json_lines, weather_sql.APPEND_WEATHER_JSON_LINES_SQL),
    (weather.weather_district_days, weather_sql.WEATHER_DISTRICT_DAYS_SQL),
    (weather.selected_weather_stations, weather_sql.SELECTED_WEATHER_STATIONS_SQL),
    (weather.weather_request_grid, weather_sql.WEATHER_REQUEST_GRID_SQL),
    (weather.weather_request_backlog, weather_sql.WEATHER_REQUEST_BACKLOG_SQL),
    (weather.merge_weather_days, weather_sql.MERGE_WEATHER_DAYS_SQL),
    (weather.weather_value_parse_failures, weather_sql.WEATHER_VALUE_PARSE_FAILURES_SQL),
    (weather.weather_station_month_summary, weather_sql.WEATHER_STATION_MONTH_SUMMARY_SQL),
    (weather.missing_weather_days, weather_sql.MISSING_WEATHER_DAYS_SQL),
    (features.district_hour_pollution, features_sql.DISTRICT_HOUR_POLLUTION_SQL),
    (features.build_feature_table, features_sql.BUILD_FEATURE_TABLE_SQL),
    (features.replace_feature_period, features_sql.REPLACE_FEATURE_PERIOD_SQL),
    (features.feature_point_lookup, features_sql.FEATURE_POINT_LOOKUP_SQL),
    (features.first_district_hours, features_sql.FIRST_DISTRICT_HOURS_SQL),
    (features.complete_cases, features_sql.COMPLETE_CASES_SQL),
    (features.feature_coverage_by_district, features_sql.FEATURE_COVERAGE_BY_DISTRICT_SQL),
    (features.monthly_district_report, features_sql.MONTHLY_DISTRICT_REPORT_SQL),
    (features.district_diurnal_no2_profile, features_sql.DISTRICT_DIURNAL_NO2_PROFILE_SQL),
    (features.weekday_hour_no2_profile, features_sql.WEEKDAY_HOUR_NO2_PROFILE_SQL),
    (features.top_no2_district_hours, features_sql.TOP_NO2_DISTRICT_HOURS_SQL),
    (features.rainy_vs_dry_no2, features_sql.RAINY_VS_DRY_NO2_SQL),
    (features.wind_class_no2, features_sql.WIND_CLASS_NO2_SQL),
    (features.district_daily_no2_rank, features_sql.DISTRICT_DAILY_NO2_RANK_SQL),
    (training.build_training_export, training_sql.BUILD_TRAINING_EXPORT_SQL),
    (training.class_counts, training_sql.CLASS_COUNTS_SQL),
    (modelling.calibration_lines, training_sql.CALIBRATION_LINES_SQL),
    (modelling.pair_screen_report, training_sql.PAIR_SCREEN_REPORT_SQL),
    (modelling.ols_fit_pair, training_sql.OLS_FIT_PAIR_SQL),
    (modelling.ols_fitted_values, training_sql.OLS_FITTED_VALUES_SQL),
    (modelling.traffic_no2_fit_by_district, training_sql.TRAFFIC_NO2_FIT_BY_DISTRICT_SQL),
    (modelling.lagged_traffic_no2_fit, training_sql.LAGGED_TRAFFIC_NO2_FIT_SQL),
    (streaming.stream_traffic_hourly, traffic_sql.STREAM_TRAFFIC_HOURLY_SQL),
    (streaming.stream_district_hour_pollution, features_sql.STREAM_DISTRICT_HOUR_POLLUTION_SQL),
    (streaming.stream_weather_latest, weather_sql.STREAM_WEATHER_LATEST_SQL),
]

# The dirty copy of the tables (nulls, repeated rows and keys) exercises the
# parsing and deduplication rules; the chain that builds on them is covered
# by the feature table and training cases.
ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "ingest_air_files", "air_station_hours", "air_daily_max_mean", "invalid_air_lines", "duplicate_air_days",
    "longest_invalid_run", "locate_traffic_hours", "unlocated_traffic_hours", "ingest_traffic_files",
    "sensor_reporting_report", "late_traffic_readings", "weather_response_triage", "ingest_weather_responses",
    "append_weather_json_lines", "missing_weather_days", "weather_request_backlog", "build_feature_table",
    "build_training_export", "pair_screen_report", "air_pollutant_summary", "sensor_district_conflicts",
}]


def _name(case) -> str:
    return case[0].__name__


@pytest.mark.parametrize("job,sql", CASES, ids=[_name(c) for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    cols, rows = duckdb_rows(small_dir, sql)
    assert_same_rows(job(spark, small_dir), cols, rows)


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[_name(c) for c in ODD_CASES])
def test_matches_reference_sql_on_dirty_tables(spark, odd_dir, job, sql):
    cols, rows = duckdb_rows(odd_dir, sql)
    assert_same_rows(job(spark, odd_dir), cols, rows)
