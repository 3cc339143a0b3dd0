"""SQL over the result tables, for analysts who prefer to write a report as a query."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airgrid.plans import stages

STATION_AREAS_SQL = """
SELECT w.indicativo, count(DISTINCT f.distrito) AS districts, count(*) AS hours, avg(f.avg_no2) AS mean_no2,
  max(f.max_no2) AS peak_no2, avg(f.intensidad) AS mean_intensidad
FROM features f JOIN weather_days w ON f.distrito = w.distrito AND f.fecha = w.fecha
GROUP BY w.indicativo
"""


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Run a SELECT statement that names each DataFrame of ``views`` as a table.

    The names hold for this statement only: they hide tables and views of the
    session that are called the same, and leave them as they are.
    """
    suffix = uuid.uuid4().hex
    for name, df in views.items():
        df.createOrReplaceTempView(f"{name}_{suffix}")
    try:
        named = ", ".join(f"`{name}` AS (SELECT * FROM `{name}_{suffix}`)" for name in views)
        query = statement.strip().rstrip(";")
        return spark.sql(f"WITH {named} SELECT * FROM (\n{query}\n)")
    finally:
        for name in views:
            spark.catalog.dropTempView(f"{name}_{suffix}")


def analyst_sql_report(spark: SparkSession, data_dir: str, query: str = STATION_AREAS_SQL) -> DataFrame:
    """Answer an SQL question over the tables ``features``, ``traffic_hours``, ``air_hours`` and ``weather_days``.

    The default question compares the areas that each weather station serves.
    """
    views = {
        "features": stages.feature_rows(spark, data_dir),
        "traffic_hours": stages.located_hours(spark, data_dir),
        "air_hours": stages.station_hours(spark, data_dir),
        "weather_days": stages.weather_district_days(spark, data_dir),
    }
    return sql_over_views(spark, views, query)
