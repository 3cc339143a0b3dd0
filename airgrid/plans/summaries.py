"""Stored daily summaries per district, from which percentiles of any period are read.

A summary is a quantile sketch: a few kilobytes however many values it covers,
which merge with those of other days.  Questions about a period thus read small
stored rows and neither the raw feeds nor the hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.plans import stages
from airgrid.session import new_work_dir
from airgrid.sources.schemas import POLLUTANTS
from airgrid.sources.sinks import write_partitioned

SKETCH_SIZE = 1000  # keeps ranks within about 0.3% of the number of values
SUMMARIES = "distrito bigint, measure string, n bigint, sketch binary, fecha date"
PERCENTILES = (50, 95, 99)


def daily_summaries(spark: SparkSession, data_dir: str, days: stages.Days = None) -> DataFrame:
    """One row per district, date and measure: the number of values and their sketch.

    Measures are ``intensidad``, of located sensor hours, and ``no2``, ``pm25``,
    ``nox`` and ``o3``, of station hours with a district.  NULL values don't count.
    """
    traffic = stages.located_hours(spark, data_dir, days).select("distrito", "fecha", F.lit("intensidad").alias("measure"), F.col("intensidad").alias("value"))
    stations = stages.station_hours(spark, data_dir).where("distrito IS NOT NULL")
    if days is not None:
        stations = stations.where(F.col("fecha").between(*[F.lit(d).cast("date") for d in days]))
    values = F.array(*[F.struct(F.lit(p).alias("measure"), F.col(p).alias("value")) for p in POLLUTANTS.values()])
    both = traffic.unionByName(stations.select("distrito", "fecha", F.inline(values))).where("value IS NOT NULL")
    return both.groupBy("distrito", "fecha", "measure").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def store_daily_summaries(spark: SparkSession, data_dir: str, store: str, days: stages.Days = None) -> str:
    """Store the summaries, or replace those of ``days`` (first and last, inclusive) and leave other days as they are."""
    return write_partitioned(daily_summaries(spark, data_dir, days), store, "fecha")


def stored_percentiles(spark: SparkSession, store: str, start: str, end: str) -> DataFrame:
    """Percentiles of each district and measure from ``start`` to ``end``, inclusive, from the stored summaries alone."""
    period = spark.read.schema(SUMMARIES).parquet(store).where(F.col("fecha").between(*[F.lit(d).cast("date") for d in (start, end)]))
    merged = period.groupBy("distrito", "measure").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES]
    return merged.select("distrito", "measure", "n", *found)


def period_percentiles(
    spark: SparkSession, data_dir: str, start: str = "2013-01-02", end: str = "2013-01-08", store: str | None = None
) -> DataFrame:
    """Traffic and pollution percentiles per district for a period.

    ``store`` is a folder of stored summaries; without one they are made first.
    """
    return stored_percentiles(spark, store or store_daily_summaries(spark, data_dir, new_work_dir(spark, "summaries")), start, end)
