"""Row counts along the way from the raw feeds to the training set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.columns import reading_date, reading_hour
from airgrid.operators import air, features, traffic, training
from airgrid.plans import stages
from airgrid.sources.sinks import materialize
from airgrid.sources.tables import read_table


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage, to show where data is lost: ``step, stage, rows``.

    Stages that later ones build on are stored once, so no feed is parsed twice
    for the sake of a count.
    """
    readings = read_table(spark, data_dir, "traffic_readings")
    is_valid = (F.col("error") == traffic.VALID_ERROR) & reading_date("fecha").isNotNull() & reading_hour("fecha").isNotNull()
    hours = materialize(traffic.measured(stages.sensor_hours(spark, data_dir)), "counted_hours")
    located = materialize(traffic.locate(hours, read_table(spark, data_dir, "traffic_sensors")), "counted_located")
    district_hours = traffic.district_hour(located)
    air_readings = materialize(stages.air_readings(spark, data_dir), "counted_air_readings")
    air_hours = materialize(air.station_hours(air_readings, read_table(spark, data_dir, "air_stations")), "counted_air_hours")
    rows = materialize(
        features.feature_table(
            district_hours, features.district_hour_air(air_hours), stages.weather_district_days(spark, data_dir)
        ),
        "counted_features",
    )
    complete = features.complete_cases(rows)
    counted = [
        ("traffic_readings", readings),
        ("traffic_valid", readings.where(is_valid)),
        ("traffic_hours", hours),
        ("traffic_located", located),
        ("traffic_district_hours", district_hours),
        ("air_lines", read_table(spark, data_dir, "air_lines")),
        ("air_readings", air_readings),
        ("air_hours", air_hours),
        ("air_located", air_hours.where(F.col("distrito").isNotNull())),
        ("features", rows),
        ("complete", complete),
        ("training", training.training_export(training.training_rows(complete))),
    ]
    counts = [
        df.agg(F.count("*").alias("rows")).select(F.lit(step).alias("step"), F.lit(stage).alias("stage"), "rows")
        for step, (stage, df) in enumerate(counted, start=1)
    ]
    return reduce(DataFrame.unionByName, counts)
