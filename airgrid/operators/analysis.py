"""Reports over the feature table, air readings and traffic hours.

All are aggregations with partial (map-side) combining.  Rankings use window
functions partitioned by small, bounded groups (the districts of one city and
day) or a per-district top-k, which Spark evaluates with a group limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.columns import month_start
from airgrid.sources.schemas import POLLUTANTS


def city_of(distrito: str = "distrito"):
    """City index of a global district id (``city_index * 100 + district``)."""
    return F.floor(F.col(distrito) / 100)


def monthly_district_report(features: DataFrame) -> DataFrame:
    return features.groupBy("distrito", month_start("fecha").alias("month")).agg(
        F.count("*").alias("hours"),
        F.avg("intensidad").alias("mean_intensidad"),
        F.avg("avg_no2").alias("mean_no2"),
        F.max("max_no2").alias("peak_no2"),
        F.count(F.when(F.col("max_no2") > 200, 1)).alias("hours_no2_over_200"),
        F.avg("tmed").alias("mean_tmed"),
    )


def diurnal_profile(features: DataFrame) -> DataFrame:
    """Mean NO2 and traffic by hour of day per district."""
    return features.groupBy("distrito", "hora").agg(
        F.avg("avg_no2").alias("mean_avg_no2"),
        F.avg("max_no2").alias("mean_max_no2"),
        F.avg("intensidad").alias("mean_intensidad"),
        F.count("*").alias("days"),
    )


def weekday_hour_profile(features: DataFrame) -> DataFrame:
    return features.groupBy("dia_semana", "hora").agg(
        F.avg("max_no2").alias("mean_max_no2"),
        F.avg("intensidad").alias("mean_intensidad"),
        F.count("*").alias("rows"),
    )


def rainy_vs_dry(features: DataFrame) -> DataFrame:
    rows = features.where(F.col("prec").isNotNull() & F.col("avg_no2").isNotNull())
    return rows.groupBy("distrito", (F.col("prec") > 0).alias("wet")).agg(
        F.avg("avg_no2").alias("mean_avg_no2"), F.avg("intensidad").alias("mean_intensidad"), F.count("*").alias("hours")
    )


def wind_class_no2(features: DataFrame, top_class: int = 6) -> DataFrame:
    wind = F.least(F.lit(top_class), F.greatest(F.lit(0), F.floor("velmedia"))).cast("int")
    return (
        features.where(F.col("velmedia").isNotNull())
        .groupBy(wind.alias("wind_class"))
        .agg(F.avg("max_no2").alias("mean_max_no2"), F.avg("avg_no2").alias("mean_avg_no2"), F.count("*").alias("hours"))
    )


def top_no2_hours(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of each district with the greatest peak NO2; ties go to the earlier date and hour."""
    order = Window.partitionBy("distrito").orderBy(F.col("max_no2").desc(), "fecha", "hora")
    return (
        features.where(F.col("max_no2").isNotNull())
        .select("distrito", "fecha", "hora", "max_no2", "intensidad", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= k)
        .select("distrito", F.col("rank").cast("int").alias("rank"), "fecha", "hora", "max_no2", "intensidad")
    )


def daily_no2_rank(features: DataFrame) -> DataFrame:
    """Dense rank of districts by daily mean NO2 within their city and day."""
    daily = (
        features.groupBy("distrito", "fecha")
        .agg(F.avg("avg_no2").alias("mean_no2"))
        .where(F.col("mean_no2").isNotNull())
    )
    order = Window.partitionBy(city_of(), "fecha").orderBy(F.col("mean_no2").desc())
    return daily.select("distrito", "fecha", "mean_no2", F.dense_rank().over(order).cast("int").alias("rank"))


def traffic_share(district_hours: DataFrame) -> DataFrame:
    """Each district's share of its city's daily traffic (sum of hourly means); NULL on a day when the city has none."""
    totals = district_hours.groupBy("distrito", "fecha").agg(F.sum("intensidad_mean").alias("total"))
    city = Window.partitionBy(city_of(), "fecha")
    return totals.select("distrito", "fecha", "total", F.try_divide("total", F.sum("total").over(city)).alias("share"))


def feature_coverage(traffic_hours: DataFrame, station_hours: DataFrame, features: DataFrame) -> DataFrame:
    """Per district, hours with traffic, with air readings, with both, and with weather."""
    traffic = traffic_hours.groupBy("distrito").agg(F.count_distinct("fecha", "hora").alias("traffic_hours"))
    air = (
        station_hours.where(F.col("distrito").isNotNull())
        .groupBy("distrito")
        .agg(F.count_distinct("fecha", "hora").alias("air_hours"))
    )
    both = features.groupBy("distrito").agg(
        F.count("*").alias("both_hours"), F.count("tmed").alias("weather_hours")
    )
    joined = traffic.join(air, "distrito", "full").join(both, "distrito", "full")
    return joined.select(
        "distrito",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("traffic_hours", "air_hours", "both_hours", "weather_hours")],
    )


def no2_percentiles(station_hours: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of station-hour NO2 per district, with the exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    with ``accuracy`` 10,000 the rank error is at most 0.01% of the rows.
    """
    rows = station_hours.where(F.col("distrito").isNotNull() & F.col("no2").isNotNull())
    q = F.percentile_approx("no2", [0.5, 0.95], accuracy)
    return rows.groupBy("distrito").agg(F.count("*").alias("n"), q.alias("q")).select(
        "distrito", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def distinct_sensors(located: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct reporting sensors per district and day.

    Uses HyperLogLog sketches (``hll_sketch_agg``): they merge across
    partitions, hold a fixed few kilobytes per group whatever the data size,
    and count small sets exactly.
    """
    return located.groupBy("distrito", "fecha").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("identif", lg_config_k)).alias("sensors")
    )


def median_intensity_by_hour(hours: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median hourly sensor intensity per hour of day, with the exact count."""
    rows = hours.where(F.col("intensidad").isNotNull() & ~F.isnan("intensidad"))
    return rows.groupBy("hora").agg(
        F.count("*").alias("n"), F.percentile_approx("intensidad", 0.5, accuracy).alias("median_intensidad")
    )


def exposure_hours(pollution: DataFrame, limit: float = 200.0) -> DataFrame:
    """Hours per district day whose peak NO2 exceeds ``limit`` while traffic is above the district's median.

    ``pollution`` holds one row per district hour.  Output: ``distrito, fecha,
    exposure_hours, peak_no2`` (greatest NO2 among those hours),
    ``median_intensidad, rank``.  District days with equal counts share a rank.
    The rank comes from a count of days per number of hours, a day having at
    most 24, so the days themselves are never sorted in one task.
    """
    medians = pollution.groupBy("distrito").agg(F.median("intensidad").alias("median_intensidad"))
    exposed = (F.col("max_no2") > limit) & (F.col("intensidad") > F.col("median_intensidad"))
    days = (
        pollution.join(medians, "distrito")
        .groupBy("distrito", "fecha", "median_intensidad")
        .agg(F.count(F.when(exposed, 1)).alias("exposure_hours"), F.max(F.when(exposed, F.col("max_no2"))).alias("peak_no2"))
    )
    above = Window.orderBy(F.desc("exposure_hours")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = days.groupBy("exposure_hours").agg(F.count("*").alias("days")).select(
        "exposure_hours", (F.coalesce(F.sum("days").over(above), F.lit(0)) + 1).alias("rank")
    )
    return days.join(ranks, "exposure_hours").select(
        "distrito", "fecha", "exposure_hours", "peak_no2", "median_intensidad", "rank"
    )


def masking_effect(zero: DataFrame, null: DataFrame) -> DataFrame:
    """Pollutant means per district with invalid readings as 0 and as NULL.

    Both are feature tables with the same keys.  Output: ``distrito, pollutant,
    mean_zero, mean_null, shift`` (their difference) and ``hours_lost``, the
    hours that have a mean only because of the zeros.
    """
    names = list(POLLUTANTS.values())
    keys = ["fecha", "hora", "distrito"]
    both = zero.select(*keys, *[F.col(f"avg_{n}").alias(f"zero_{n}") for n in names]).join(
        null.select(*keys, *[F.col(f"avg_{n}").alias(f"null_{n}") for n in names]), keys
    )

    def effect(name: str) -> Column:
        as_zero, as_null = F.col(f"zero_{name}"), F.col(f"null_{name}")
        return F.struct(
            F.lit(name).alias("pollutant"),
            F.avg(as_zero).alias("mean_zero"),
            F.avg(as_null).alias("mean_null"),
            F.round(F.avg(as_null) - F.avg(as_zero), 6).alias("shift"),
            F.count(F.when(as_zero.isNotNull() & as_null.isNull(), 1)).alias("hours_lost"),
        )

    return both.groupBy("distrito").agg(F.array(*[effect(n) for n in names]).alias("effects")).select(
        "distrito", F.inline("effects")
    )
