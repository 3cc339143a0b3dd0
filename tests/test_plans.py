"""Physical plan checks: no Python in the jobs, pruned scans, and one scan per raw feed."""

from __future__ import annotations

import re

from airgrid.operators import traffic as operators
from airgrid.plans import features, stages, traffic, training
from airgrid.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_reads_each_feed_once(spark, small_dir):
    plan = _plan(stages.feature_rows(spark, small_dir))
    assert "Python" not in plan
    for table in ("traffic_readings", "air_lines", "weather_responses"):
        assert len(re.findall(rf"{table}\.parquet", plan)) == 1, table


def test_traffic_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(stages.sensor_hours(spark, small_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schema is not None
    assert "ocupacion" not in schema.group(1) and "vmed" not in schema.group(1)
    assert "PushedFilters: [IsNotNull(error), EqualTo(error,N)]" in plan


def test_lookup_broadcast_only_within_its_size_bound(spark):
    from airgrid.operators.joins import broadcast_if_small

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        lookup = spark.range(10).withColumnRenamed("id", "k")
        small = _plan(facts.join(broadcast_if_small(lookup, max_rows=10), "k"))
        large = _plan(facts.join(broadcast_if_small(lookup, max_rows=9), "k"))
        assert "BroadcastHashJoin" in small
        assert "BroadcastHashJoin" not in large
        assert facts.join(broadcast_if_small(lookup, max_rows=9), "k").count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _parses_every_reading(df) -> bool:
    return re.search(r"Filter .*error#.*RLIKE", _plan(df)) is not None


def test_times_are_parsed_once_per_sensor_hour(spark, small_dir):
    assert not _parses_every_reading(stages.sensor_hours(spark, small_dir))


def test_times_of_one_month_are_parsed_once_per_sensor_hour(spark, small_dir):
    assert not _parses_every_reading(stages.feature_rows(spark, small_dir, days=("2013-01-01", "2013-01-31")))


def test_class_counts_parse_times_once_per_sensor_hour(spark, small_dir):
    assert not _parses_every_reading(training.class_counts(spark, small_dir))


def _sensor_grouping(df) -> set[str]:
    """The columns by which rows of single sensors are grouped or sent to other tasks."""
    found = re.findall(r"(?:HashAggregate\(keys=\[|hashpartitioning\()(identif#[^\])]*)", _plan(df))
    return {name for keys in found for name in re.findall(r"([a-z_]+)#", keys)}


def test_a_replaced_month_groups_sensors_by_day(spark, small_dir):
    """A row per sensor hour would take 24 times as many groups in memory and rows in the shuffle."""
    month = stages.feature_rows(spark, small_dir, days=("2013-01-01", "2013-01-31"))
    assert _sensor_grouping(month) == {"identif", "day_text"}


def _shuffled_by(df) -> list[set[str]]:
    return [set(re.findall(r"([a-z_]+)#", keys)) for keys in re.findall(r"hashpartitioning\(([^)]*)\)", _plan(df))]


def test_ingest_shuffles_one_row_per_sensor_day(spark, small_dir):
    """A row per sensor hour would be 24 times as many, in the sums per file, those per period and the write alike."""
    hours = operators.sensor_hours_by_period(*read_tables(spark, small_dir, "traffic_readings", "source_files"))
    assert _shuffled_by(hours) == [{"periodo"}, {"periodo", "identif", "fecha"}, {"archivo", "identif", "day_text"}]


def test_peak_hour_shuffles_the_hours_of_a_sensor_together(spark, small_dir):
    assert _shuffled_by(traffic.traffic_sensor_peak_hour(spark, small_dir)) == [{"identif"}, {"identif", "day_text"}]


def test_class_counts_add_each_reading_to_one_hour_only(spark, small_dir):
    plan = _plan(training.class_counts(spark, small_dir))
    assert len(set(re.findall(r"partial_sum\(intensidad#\d+\) FILTER \(WHERE \(hour_text#\d+ = (\d\d)\)\)", plan))) == 24


def test_coverage_reads_stored_stages(spark, small_dir):
    """The counts and the feature table share them, so the raw feeds aren't aggregated again for each use."""
    plan = _plan(features.feature_coverage_by_district(spark, small_dir))
    assert "district_traffic" in plan and "traffic_readings" not in plan and "air_lines" not in plan


def test_anomalies_sort_no_sensor_hours(spark, small_dir):
    """Only the usual levels, one row per sensor and hour of day, are held in memory."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(traffic.sensor_intensity_anomalies(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_identifiers_without_letters_are_tried_as_numbers(spark):
    hours = spark.createDataFrame([(i, None, 1, 5.0) for i in ("TC1", "12", " 12", "+12", "1e1", "12.5", "")], "identif string, fecha date, hora int, intensidad double")
    sensors = spark.createDataFrame([(12, "TC9", 3), (10, "TC8", 4), (1, "TC7", 5)], "id bigint, cod_cent string, distrito bigint")
    located = operators.locate(hours, sensors)
    assert re.search(r"RLIKE\(identif#\d+, \[A-Za-z\]\)", _plan(located))
    assert {(r.identif, r.distrito) for r in located.collect()} == {("12", 3), (" 12", 3), ("+12", 3)}
