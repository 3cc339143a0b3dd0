"""Air quality: from parsed readings to station hours, daily statistics and data quality.

Scale notes.  Readings are grouped with partial aggregation, so a station or
pollutant holding a large share of lines is combined inside each input task
before the shuffle.  The four pollutants are aligned by one conditional
aggregation (a pivot with fixed values), which costs one shuffle instead of a
chain of full outer joins.  Only the run-length report orders readings in
time, and it does so after reducing them to one row per station hour, so its
groups are bounded by the hours of the study period, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.columns import day_range_inclusive, hour_index, label_date, label_hour, month_start
from airgrid.sources.air_lines import hourly_readings, is_short, loading_air_lines, parse_air_lines
from airgrid.sources.schemas import AIR_HOURS, POLLUTANTS, VALID_FLAG

NO2, PM25, NOX, O3 = 8, 9, 12, 14


def station_hours(readings: DataFrame, stations: DataFrame, pollutants: dict[int, str] = POLLUTANTS) -> DataFrame:
    """One row per station and hour with the largest value of each pollutant and the station's district.

    Output: ``station, fecha, hora, no2, pm25, nox, o3, distrito``.  A pollutant
    with no non-NULL value in the hour is NULL; repeated lines collapse.
    """
    aligned = readings.groupBy("station", "fecha", "hora").agg(
        *[F.max(F.when(F.col("pollutant") == code, F.col("value"))).alias(name) for code, name in pollutants.items()]
    )
    located = stations.select(F.col("identif").alias("station"), "distrito")
    return aligned.join(located, "station", "left").select(
        "station", "fecha", "hora", *pollutants.values(), "distrito"
    )


def align_by_full_joins(per_pollutant: dict[str, DataFrame], stations: DataFrame) -> DataFrame:
    """Align separate per-pollutant tables by chained full outer joins on station, date and hour.

    Each input holds ``station, fecha, hora, value`` for one pollutant; the
    output has the same columns as ``station_hours``.  Unlike the aggregation in
    ``station_hours``, duplicate station hours multiply through the joins, so
    use this form only where the inputs are already one row per station hour
    (or where that multiplication is wanted).  Every join shuffles both sides;
    ``station_hours`` aligns all pollutants in one shuffle.
    """
    keys = ["station", "fecha", "hora"]
    names = list(per_pollutant)
    aligned = per_pollutant[names[0]].select(*keys, F.col("value").alias(names[0]))
    for name in names[1:]:
        other = per_pollutant[name].select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("value").alias(name))
        cond = [aligned[k] == other[f"_{k}"] for k in keys]
        joined = aligned.join(other, cond, "full")
        aligned = joined.select(
            *[F.coalesce(joined[k], joined[f"_{k}"]).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not c.startswith("_")],
        )
    located = stations.select(F.col("identif").alias("station"), "distrito")
    return aligned.join(located, "station", "left").select(*keys, *names, "distrito")


def daily_max_mean(days: DataFrame) -> DataFrame:
    """Daily maximum and mean of the 24 hourly values of each station, pollutant and day.

    ``days`` holds one row per line with its 24 ``values``; lines are not split
    into hours.  With repeated lines each hour takes its largest value.
    ``max_cont`` is the greatest non-NULL value (compared as numbers);
    ``avg_cont`` is the sum of the 24 values over 24, NULL when any of them is NULL.
    """
    largest = F.array(*[F.max(F.get("values", F.lit(h))) for h in range(AIR_HOURS)])
    merged = days.groupBy("station", "pollutant", "fecha").agg(largest.alias("values"))
    total = F.aggregate("values", F.lit(0.0), lambda total, value: total + value)
    return merged.select("station", "pollutant", "fecha", F.array_max("values").alias("max_cont"), (total / AIR_HOURS).alias("avg_cont"))


def invalid_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of loading files that cannot give a full day of readings.

    Reason ``short`` (fixed width under 164 characters, CSV under 57 fields) or
    else ``bad_date``.  CSV header lines are not lines of readings and are skipped.
    Output: ``archivo, num_linea, reason, linea``.
    """
    parsed = parse_air_lines(loading_air_lines(lines, files)).where(~F.col("is_header"))
    reason = F.when(is_short(), F.lit("short")).when(F.col("fecha").isNull(), F.lit("bad_date"))
    return parsed.select("archivo", "num_linea", reason.alias("reason"), "linea").where(F.col("reason").isNotNull())


def duplicate_days(days: DataFrame) -> DataFrame:
    """Station, pollutant and day delivered on two or more lines; ``identical`` when all lines are the same text."""
    return (
        days.groupBy("station", "pollutant", "fecha")
        .agg(F.count("*").alias("lines"), (F.min("linea") == F.max("linea")).alias("identical"))
        .where(F.col("lines") >= 2)
    )


def validity_report(readings: DataFrame) -> DataFrame:
    """Share of valid readings per station, pollutant and month; repeated lines count again."""
    valid = F.col("flag") == VALID_FLAG
    return (
        readings.groupBy("station", "pollutant", month_start("fecha").alias("month"))
        .agg(
            F.count("flag").alias("hours"),
            F.count(F.when(valid, 1)).alias("valid_hours"),
            F.avg(F.when(valid, F.col("value"))).alias("mean_valid"),
        )
        .select(
            "station",
            "pollutant",
            "month",
            "hours",
            "valid_hours",
            F.when(F.col("hours") > 0, F.col("valid_hours") / F.col("hours")).alias("valid_share"),
            "mean_valid",
        )
    )


def valid_station_hours(readings: DataFrame, pollutant: int) -> DataFrame:
    """Valid readings of one pollutant, one per station hour (the largest when repeated)."""
    return (
        readings.where((F.col("pollutant") == pollutant) & (F.col("flag") == VALID_FLAG))
        .groupBy("station", "fecha", "hora")
        .agg(F.max("value").alias("value"))
    )


def longest_invalid_run(readings: DataFrame) -> DataFrame:
    """Longest run of consecutive non-valid hours per station and pollutant, earliest on ties.

    Readings are first reduced to one per station, pollutant and hour; an hour
    counts as valid when any of its readings is flagged ``V``.  Runs are found
    by numbering the invalid hours in time order: within a run the hour index
    minus that number is constant.
    """
    hours = (
        readings.groupBy("station", "pollutant", "fecha", "hora")
        .agg(F.max(F.coalesce(F.col("flag") == VALID_FLAG, F.lit(False))).alias("valid"))
        .where(~F.col("valid"))
        .select("station", "pollutant", hour_index("fecha", "hora").alias("t"))
    )
    order = Window.partitionBy("station", "pollutant").orderBy("t")
    runs = (
        hours.withColumn("run", F.col("t") - F.row_number().over(order))
        .groupBy("station", "pollutant", "run")
        .agg(F.count("*").alias("length"), F.min("t").alias("start"))
    )
    best = runs.groupBy("station", "pollutant").agg(
        F.max(F.struct("length", (-F.col("start")).alias("neg_start"))).alias("best")
    )
    start = -F.col("best.neg_start")
    return best.select(
        "station",
        "pollutant",
        F.col("best.length").alias("longest_run"),
        label_date(start).alias("run_start_fecha"),
        label_hour(start).alias("run_start_hora"),
    )


def o3_daily_max_8h_mean(readings: DataFrame, window_hours: int = 8, min_hours: int = 6) -> DataFrame:
    """Daily maximum of the rolling 8-hour mean ozone per station.

    Each valid hourly reading is copied to the 8 end hours whose window holds
    it; an end hour with a valid reading of its own and at least ``min_hours``
    readings in its window has a mean, and belongs to the date of its label.
    This is a plain aggregation, so no station's series is ever ordered in one
    task.  Output: ``station, fecha, max_8h_mean, hours_defined``.
    """
    valid = valid_station_hours(readings, O3).select("station", hour_index("fecha", "hora").alias("t"), "value")
    spread = valid.select("station", "value", F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1))).alias("k"), "t")
    means = (
        spread.groupBy("station", (F.col("t") + F.col("k")).alias("end"))
        .agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.max(F.col("k") == 0).alias("has_own"))
        .where(F.col("has_own") & (F.col("n") >= min_hours))
    )
    return means.groupBy("station", label_date("end").alias("fecha")).agg(
        F.max("mean").alias("max_8h_mean"), F.count("*").cast("int").alias("hours_defined")
    )


def pm25_daily_means(readings: DataFrame, limit: float = 25.0, min_hours: int = 18) -> DataFrame:
    """Daily mean of valid PM2.5 hours per station, for days with at least ``min_hours`` valid hours."""
    return (
        valid_station_hours(readings, PM25)
        .groupBy("station", "fecha")
        .agg(F.avg("value").alias("daily_mean"), F.count("*").cast("int").alias("valid_hours"))
        .where(F.col("valid_hours") >= min_hours)
        .select("station", "fecha", "daily_mean", "valid_hours", (F.col("daily_mean") > limit).alias("above"))
    )


def no2_exceedances(readings: DataFrame, limit: float = 200.0) -> DataFrame:
    """Hours per station and day with valid NO2 above ``limit``, with the valid hours and the peak."""
    return (
        valid_station_hours(readings, NO2)
        .groupBy("station", "fecha")
        .agg(
            F.count(F.when(F.col("value") > limit, 1)).cast("int").alias("hours_over"),
            F.count("*").cast("int").alias("valid_hours"),
            F.max("value").alias("peak"),
        )
    )


def pollutant_summary(days: DataFrame, codes: DataFrame) -> DataFrame:
    """Per pollutant code in the air lines: lines, stations, days, valid share and mean valid value, with its name.

    ``days`` are parsed day rows of all codes; ``codes`` is the pollutant
    catalogue (``codigo, magnitud, unidad``), joined by code.
    """
    hours = hourly_readings(days, pollutants=None)
    valid = F.col("flag") == VALID_FLAG
    per_code = hours.groupBy("pollutant").agg(
        (F.count("*") / AIR_HOURS).cast("bigint").alias("lines"),
        F.count_distinct("station").alias("stations"),
        F.count_distinct("fecha").alias("days"),
        F.try_divide(F.count(F.when(valid, 1)), F.count("flag")).alias("valid_share"),
        F.avg(F.when(valid, F.col("value"))).alias("mean_valid"),
    )
    catalogue = codes.select(F.col("codigo").cast("int").alias("pollutant"), "magnitud", "unidad")
    return per_code.join(catalogue, "pollutant", "left").select(
        "pollutant", "magnitud", "unidad", "lines", "stations", "days", "valid_share", "mean_valid"
    )


# Upper limits of air quality classes 1 to 5 (good to very poor); class 6 lies above the last.
INDEX_LIMITS: dict[str, tuple[float, ...]] = {
    "no2": (40, 90, 120, 230, 340),
    "o3": (50, 100, 130, 240, 380),
    "pm25": (10, 20, 25, 50, 75),
}


def quality_index(
    readings: DataFrame, stations: DataFrame, limits: dict[str, tuple[float, ...]] = INDEX_LIMITS, min_hours: int = 18
) -> DataFrame:
    """Air quality index per station hour, from valid readings only.

    NO2 and ozone are graded by the hour's reading, PM2.5 by the mean of the
    valid readings of the last 24 hours when there are ``min_hours`` of them.  A
    value equal to a limit is in the lower class.  ``index`` is the highest
    class and ``worst`` its pollutant (NO2, ozone, PM2.5 in this order on ties).
    The window orders one row per hour of a station, whatever the readings.
    """
    value = F.when(F.col("flag") == VALID_FLAG, F.col("value"))
    hours = readings.groupBy("station", "fecha", "hora").agg(
        *[F.max(F.when(F.col("pollutant") == code, value)).alias(name) for code, name in POLLUTANTS.items() if name in limits]
    )
    day = Window.partitionBy("station").orderBy(hour_index("fecha", "hora")).rangeBetween(-23, 0)
    hours = hours.withColumn("pm25", F.when(F.count("pm25").over(day) >= min_hours, F.avg("pm25").over(day)))

    def grade(name: str) -> Column:
        above = sum((F.col(name) > limit).cast("int") for limit in limits[name])
        return (above + 1).alias(f"{name}_class")

    graded = hours.select("station", "fecha", "hora", *[grade(name) for name in limits])
    index = F.greatest(*[F.col(f"{name}_class") for name in limits])
    worst = F.coalesce(*[F.when(F.col(f"{name}_class") == F.col("index"), F.lit(name)) for name in limits])
    located = stations.select(F.col("identif").alias("station"), "distrito")
    return (
        graded.withColumn("index", index)
        .where(F.col("index").isNotNull())
        .join(located, "station", "left")
        .select("station", "fecha", "hora", "distrito", *[f"{n}_class" for n in limits], "index", worst.alias("worst"))
    )


def delivery_gaps(days: DataFrame, first: str, last: str) -> DataFrame:
    """Runs of hours from ``first`` to ``last`` for which a station delivered no line of a pollutant.

    ``days`` are parsed day rows.  A line covers all hours of its day, so runs
    are made of whole days; each group holds at most the days of the period.
    Output: ``station, pollutant, start_fecha, start_hora, hours``.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    delivered = F.collect_set(F.when(F.col("fecha").between(start, end), F.col("fecha")))
    absent = F.array_sort(F.array_except(day_range_inclusive(start, end), delivered))
    return (
        days.where(F.col("pollutant").isin(list(POLLUTANTS)))
        .groupBy("station", "pollutant")
        .agg(absent.alias("absent"))
        .select("station", "pollutant", F.posexplode("absent").alias("n", "fecha"))
        .groupBy("station", "pollutant", F.date_sub("fecha", F.col("n")).alias("run"))
        .agg(F.min("fecha").alias("start_fecha"), (F.count("*") * AIR_HOURS).alias("hours"))
        .select("station", "pollutant", "start_fecha", F.lit(1).alias("start_hora"), "hours")
    )
