"""Loading only new and changed deliveries, and balanced partitioned writes."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from airgrid.sources.sinks import open_partitions, write_partitioned
from airgrid.sources.tables import read_table
from test_golden_example import air_line

READING = "PM1;2013-01-06 {}:00:00;URB;12.0;0.0;1;0.0;N;15\n"
TABLES = ("traffic_readings", "air_lines")


def put(folder, name: str, text: str, time: int) -> None:
    (folder / name).write_text(text)
    os.utime(folder / name, (time, time))


def stored(spark, store: str) -> list:
    return [sorted(map(str, read_table(spark, store, t).select(*sorted(read_table(spark, store, t).columns)).collect())) for t in TABLES]


def actions(report) -> dict:
    return {r.archivo: (r.action, r.records) for r in report.collect()}


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    put(folder, "a.csv", READING.format("01") * 2 + READING.format("02"), 1000)
    put(folder, "b [1] {x}.csv", READING.format("03").replace(";", "|"), 1000)
    put(folder, "air.txt", air_line("004", "08", "00040V") + "\n", 1000)
    return folder


def test_small_partitions_get_one_file_and_large_ones_several(spark, tmp_path):
    """Every task holds rows of every partition; one partition holds nearly all rows."""
    part = F.when(F.col("id") % 100 < 4, F.col("id") % 100).otherwise(4)
    rows = spark.range(0, 400_000, 1, 16).select(part.alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        write_partitioned(rows, str(tmp_path / "t"), "part", sort_by=("text",))
    finally:
        for key in settings:
            spark.conf.unset(key)
    files = [len(glob.glob(f"{tmp_path}/t/part={p}/*.parquet")) for p in range(5)]
    assert files[:4] == [1] * 4 and 2 <= files[4] <= 16
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400_000
    one = glob.glob(f"{tmp_path}/t/part=4/*.parquet")[0]
    texts = [r.text for r in spark.read.parquet(one).collect()]
    assert texts == sorted(texts)


def test_partitioned_writes_leave_the_session_as_it_was(spark, tmp_path):
    key, rows = "spark.sql.maxConcurrentOutputFileWriters", spark.range(100).withColumn("part", F.col("id") % 40)
    before = spark.conf.get(key, None)
    write_partitioned(rows, str(tmp_path / "t"), "part", balance=False)
    assert spark.conf.get(key, None) == before
    with open_partitions(spark, 4):
        assert spark.conf.get(key) == "4"
    assert spark.read.parquet(str(tmp_path / "t")).groupBy("part").count().count() == 40
