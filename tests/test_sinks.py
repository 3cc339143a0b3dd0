"""Stored layouts: partition replacement, idempotent reruns, appends and the export guard."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airgrid.plans import air, features, traffic, training, weather
from airgrid.sources.sinks import append_json_lines, export_csv, write_partitioned
from airgrid.sources.tables import read_table


def test_traffic_rerun_replaces_only_its_periods(spark, small_dir, scratch_dir):
    store = f"{scratch_dir}/traffic"
    first = traffic.ingest_traffic_files(spark, small_dir, store=store)
    counts = {r.periodo: r["count"] for r in first.groupBy("periodo").count().collect()}
    # Rewrite one period with a subset; the other period must stay as stored.
    subset = spark.read.parquet(store).where(F.col("periodo") == "01-2013").limit(5).collect()
    spark.createDataFrame(subset).write.mode("overwrite").parquet(f"{scratch_dir}/subset")
    write_partitioned(spark.read.parquet(f"{scratch_dir}/subset"), store, "periodo")
    after = {r.periodo: r["count"] for r in spark.read.parquet(store).groupBy("periodo").count().collect()}
    assert after["12-2012"] == counts["12-2012"] and after["01-2013"] == 5


def test_air_layout_rerun_is_idempotent(spark, small_dir, scratch_dir):
    store = f"{scratch_dir}/air"
    once = air.ingest_air_files(spark, small_dir, store=store).count()
    twice = air.ingest_air_files(spark, small_dir, store=store).count()
    assert once == twice
    partitions = {(r.pollutant, r.hora) for r in spark.read.parquet(store).select("pollutant", "hora").distinct().collect()}
    assert partitions == {(p, h) for p in (8, 9, 12, 14) for h in range(1, 25)}


def test_feature_month_replacement_is_idempotent(spark, small_dir, scratch_dir):
    store = f"{scratch_dir}/features"
    full = features.build_feature_table(spark, small_dir, store=store).count()
    features.replace_feature_period(spark, small_dir, month="2013-01-01", store=store)
    features.replace_feature_period(spark, small_dir, month="2013-01-01", store=store)
    assert features.read_features(spark, store).count() == full


def test_export_refuses_existing_target(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    export_csv(df, f"{scratch_dir}/out")
    with pytest.raises(Exception):
        export_csv(df, f"{scratch_dir}/out")


def test_json_lines_append_keeps_stored_lines(spark, small_dir, scratch_dir):
    store = f"{scratch_dir}/json"
    rows = weather.append_weather_json_lines(spark, small_dir, store=store).count()
    weather.append_weather_json_lines(spark, small_dir, store=store)
    stored = spark.read.json(store)
    assert stored.count() == 2 * rows
    assert "tmax" in stored.columns


def test_merge_equals_full_ingest_for_any_cutoff(spark, odd_dir):
    full = {tuple(r) for r in weather.ingest_weather_responses(spark, odd_dir).collect()}
    for cutoff in ("2019-01-01 00:00:00", "2019-02-02 12:00:00", "2030-01-01 00:00:00"):
        merged = weather.merge_weather_days(spark, odd_dir, cutoff=cutoff)
        assert {tuple(r) for r in merged.collect()} == full
        assert merged.count() == merged.select("indicativo", "fecha").distinct().count()


def test_merge_reads_new_responses_only(spark, odd_dir, scratch_dir):
    """The second delivery lacks the old responses; merging it twice changes nothing."""
    responses = read_table(spark, odd_dir, "weather_responses")
    at = "2019-02-02 12:00:00"
    for name, part in (("old", F.col("solicitado") < at), ("new", F.col("solicitado") >= at)):
        responses.where(part).write.parquet(f"{scratch_dir}/{name}/weather_responses.parquet")
    store = f"{scratch_dir}/store"
    weather.merge_weather_days(spark, f"{scratch_dir}/old", cutoff=at, store=store)
    want = {tuple(r) for r in weather.ingest_weather_responses(spark, odd_dir).collect()}
    for _ in range(2):
        merged = weather.merge_weather_days(spark, f"{scratch_dir}/new", cutoff=at, store=store).collect()
        assert {tuple(r) for r in merged} == want and len(merged) == len(want)


def test_training_export_has_header_in_column_order(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/export"
    training.build_training_export(spark, small_dir, target=target)
    header = spark.read.text(target).first().value
    assert header.split(",") == list(training.TRAINING_SCHEMA.names)


def test_json_lines_writer_appends(spark, scratch_dir):
    store = f"{scratch_dir}/lines"
    df = spark.createDataFrame([('{"a":1}',), ('{"a":2}',)], "j string")
    append_json_lines(df, store, "j")
    append_json_lines(df, store, "j")
    assert sorted(r.a for r in spark.read.json(store).collect()) == [1, 1, 2, 2]


def test_feature_files_are_in_lookup_order(spark, medium_dir, scratch_dir):
    features.build_feature_table(spark, medium_dir, store=scratch_dir)
    files = [f"{scratch_dir}/{f}" for f in glob.glob("month=*/*.parquet", root_dir=scratch_dir)]
    assert files
    for file in files:
        keys = [(r["fecha"], r["distrito"], r["hora"]) for r in pq.read_table(file, columns=["fecha", "distrito", "hora"]).to_pylist()]
        assert keys == sorted(keys)


def test_first_rows_come_in_chronological_order(spark, medium_dir):
    rows = [tuple(r) for r in features.first_district_hours(spark, medium_dir, n=40).select("fecha", "hora", "distrito").collect()]
    every = features.build_feature_table(spark, medium_dir).select("fecha", "hora", "distrito").collect()
    assert rows == sorted(map(tuple, every))[:40]
