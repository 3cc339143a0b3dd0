"""Jobs on inputs that leave nothing, or a single group, to work on.  All rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from airgrid.functions.columns import decimal_comma_int
from airgrid.operators import analysis, traffic
from airgrid.plans import air, features, modelling
from airgrid.plans import traffic as traffic_jobs
from airgrid.sources.sinks import read_stored, replace_partitions
from conftest import write_tables

HOURS = "identif string, fecha date, hora int, intensidad double"
SENSORS = "id long, cod_cent string, distrito long"


def test_nothing_located_counts_as_zero(spark):
    located = spark.createDataFrame([], "distrito long, intensidad double")
    assert [tuple(r) for r in traffic.located_count(located).collect()] == [(None, 0)]


def test_numeric_ids_match_and_text_codes_spread_over_tasks(spark):
    day = datetime.date(2013, 1, 1)
    hours = spark.createDataFrame([(f"TC{i}", day, 1, 5.0) for i in range(400)] + [("007", day, 1, 5.0), ("8", day, 1, 5.0)], HOURS)
    sensors = spark.createDataFrame([(7, "X7", 3), (8, "X8", 4), (8, "X8", 5)], SENSORS)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = traffic.resolve_districts(hours, sensors).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r["identif"], r["distrito"]) for r in rows if r["distrito"]) == [("007", 3), ("8", 4), ("8", 5)]
    tasks = [r["task"] for r in rows]
    assert max(tasks.count(t) for t in set(tasks)) < len(rows) / 3


def test_share_of_a_day_without_traffic_is_null(spark):
    rows = spark.createDataFrame([(28079001, datetime.date(2013, 1, 1), 0.0)], "distrito long, fecha date, intensidad_mean double")
    assert analysis.traffic_share(rows).first()["share"] is None


@pytest.mark.parametrize("text,number", [("657,0", 657), ("657", 657), ("x", None), (None, None)])
def test_altitude_with_a_decimal_comma(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(decimal_comma_int("t")).first()[0] == number


def test_a_partition_without_rows_is_emptied(spark, scratch_dir):
    rows = spark.createDataFrame([("a 1", 1), ("b", 2), ("c", 3)], "part string, n int").select("n", "part")
    replace_partitions(rows, scratch_dir, "part", [])
    replace_partitions(rows.filter("n = 2").withColumn("n", F.lit(9)), scratch_dir, "part", ["a 1", "b"])
    assert sorted(tuple(r) for r in read_stored(rows, scratch_dir).collect()) == [(3, "c"), (9, "b")]


def test_storing_jobs_return_empty_tables(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, {})
    assert air.ingest_air_files(spark, folder).count() == 0
    assert traffic_jobs.ingest_traffic_files(spark, folder).count() == 0
    built = features.build_feature_table(spark, folder)
    assert built.columns == features.FEATURE_COLUMNS and built.count() == 0


@pytest.mark.parametrize("y,x", [("max_no2", "hora"), ("max_no2", "distrito"), ("max_no2", "max_no2")])
def test_keys_and_equal_columns_can_be_fitted(spark, small_dir, y, x):
    rows = modelling.ols_fitted_values(spark, small_dir, y=y, x=x)
    assert rows.columns == ["fecha", "hora", "distrito", "x_value", "y_value", "fitted", "residual"] and rows.count() > 0
