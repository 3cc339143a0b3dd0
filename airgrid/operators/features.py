"""The hourly per-district feature table.

Traffic and air quality are each aggregated to one row per date, hour and
district before they meet.  Joining first would pair every sensor with every
station of the district; since the join keys are the grouping keys, each
group would be a full product in which every value repeats equally often, so
means and maxima are the same either way, but the joined rows would grow with
sensors times stations.  Aggregating first keeps the join at one row per
district hour on each side.  Daily weather is then repeated on each hour of
its district day by a left join; nothing is carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.columns import iso_weekday, round_half_up, round_int
from airgrid.sources.schemas import POLLUTANTS, WEATHER_VALUE_FIELDS

FEATURE_COLUMNS = (
    "fecha", "hora", "dia_semana", "distrito", "intensidad",
    "max_no2", "avg_no2", "max_o3", "avg_o3", "max_pm25", "avg_pm25", "max_nox", "avg_nox",
    "tmax", "tmed", "tmin", "velmedia", "prec", "altitud",
)
FEATURE_SCHEMA = (
    "fecha date, hora int, dia_semana int, distrito bigint, intensidad int, max_no2 double, avg_no2 int, max_o3 double,"
    " avg_o3 double, max_pm25 double, avg_pm25 double, max_nox double, avg_nox double, tmax double, tmed double,"
    " tmin double, velmedia double, prec double, altitud int"
)
KEY = ["fecha", "hora", "distrito"]


def district_hour_air(station_hours: DataFrame, pollutants: dict[int, str] = POLLUTANTS) -> DataFrame:
    """Greatest and mean station value of each pollutant per date, hour and district.

    Stations without a district are left out; NULL values are ignored.  Means
    are not rounded here.
    """
    located = station_hours.where(F.col("distrito").isNotNull())
    aggs = []
    for name in pollutants.values():
        aggs += [F.max(name).alias(f"max_{name}"), F.avg(name).alias(f"mean_{name}")]
    return located.groupBy("fecha", "hora", "distrito").agg(*aggs)


def align_air_hours(air: DataFrame, align: str = "label") -> DataFrame:
    """Match air hour labels to traffic clock hours.

    ``label`` (the default) matches equal labels, so traffic hour 0 and air
    hour 24 never match.  ``interval`` treats an air label as the end of its
    hour and shifts it one hour back, so air hour 1 meets traffic hour 0 and
    air hour 24 meets traffic hour 23.
    """
    if align == "label":
        return air
    if align == "interval":
        return air.withColumn("hora", F.col("hora") - 1)
    raise ValueError(f"align must be 'label' or 'interval', not {align!r}")


def district_hour_pollution(traffic_hours: DataFrame, air_hours: DataFrame, align: str = "label") -> DataFrame:
    """Mean traffic intensity and mean and peak NO2 per district and hour.

    Output: ``fecha, hora, distrito, intensidad, max_no2, avg_no2``.
    """
    air = align_air_hours(air_hours, align).select(*KEY, "max_no2", "mean_no2")
    return traffic_hours.select(*KEY, "intensidad_mean").join(air, KEY, "inner").select(
        *KEY,
        round_int("intensidad_mean").alias("intensidad"),
        "max_no2",
        round_int("mean_no2").alias("avg_no2"),
    )


def feature_table(traffic_hours: DataFrame, air_hours: DataFrame, weather_days: DataFrame, align: str = "label") -> DataFrame:
    """The 19-column feature table, one row per date, hour and district with both traffic and air.

    ``intensidad`` and ``avg_no2`` are means rounded half up to integers; the
    other pollutant means are rounded half up to 2 decimals; maxima are kept.
    ``dia_semana`` is the ISO weekday.  Weather columns are NULL when the
    district has no record that day.
    """
    air = align_air_hours(air_hours, align)
    weather = weather_days.select("distrito", "fecha", *WEATHER_VALUE_FIELDS, "altitud")
    joined = (
        traffic_hours.select(*KEY, "intensidad_mean")
        .join(air, KEY, "inner")
        .join(weather, ["distrito", "fecha"], "left")
    )
    return joined.select(
        "fecha",
        "hora",
        iso_weekday("fecha").alias("dia_semana"),
        "distrito",
        round_int("intensidad_mean").alias("intensidad"),
        "max_no2",
        round_int("mean_no2").alias("avg_no2"),
        "max_o3",
        round_half_up("mean_o3", 2).alias("avg_o3"),
        "max_pm25",
        round_half_up("mean_pm25", 2).alias("avg_pm25"),
        "max_nox",
        round_half_up("mean_nox", 2).alias("avg_nox"),
        *WEATHER_VALUE_FIELDS,
        F.col("altitud").cast("int").alias("altitud"),
    )


def point_lookup(features: DataFrame, fecha: str, distrito: int, hora: int) -> DataFrame:
    """The feature row of one date, district and hour: one row or none."""
    return features.where(
        (F.col("fecha") == F.lit(fecha).cast("date")) & (F.col("distrito") == distrito) & (F.col("hora") == hora)
    )


def first_rows(features: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in date, hour and district order (a top-k, not a full sort)."""
    return features.orderBy(*KEY).limit(n)


def complete_cases(features: DataFrame) -> DataFrame:
    """Rows whose NO2 and weather values are all present."""
    return features.dropna(subset=["avg_no2", "max_no2", "tmed", "prec", "tmax", "tmin", "velmedia"])


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Feature rows that differ between two versions of the table, two NULLs being equal.

    Output: ``fecha, hora, distrito, change`` (``added``, ``removed`` or
    ``changed``) and the new ``intensidad, max_no2, avg_no2``, NULL when removed.
    """
    row = F.struct(*[c for c in FEATURE_COLUMNS if c not in KEY])
    both = before.select(*KEY, row.alias("old")).join(after.select(*KEY, row.alias("new")), KEY, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *KEY, change.alias("change"), "new.intensidad", "new.max_no2", "new.avg_no2"
    )
