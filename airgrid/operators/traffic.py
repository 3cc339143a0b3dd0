"""Traffic: from raw 15-minute readings to located sensor hours and district means.

Scale notes.  Readings are the largest feed and a single faulty sensor may send
a large share of them, so every step that groups readings is an aggregation
with map-side partial aggregation: a hot sensor is combined inside each input
task before anything is shuffled, and after the hourly sum a sensor holds at
most one row per hour.  The sensor lookup is joined after that reduction; the
planner decides from its measured size whether to broadcast it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.columns import (
    date_of_text,
    day_text,
    hour_label,
    hour_of_text,
    hour_text,
    period_month,
    reading_date,
    reading_hour,
    reading_start,
    round_int,
)
from airgrid.operators.joins import broadcast_if_small

VALID_ERROR = "N"
# The clock hours of a day and the columns that hold them in ``sensor_days``.
HOUR_COLUMNS = {hour: f"h{hour:02d}" for hour in range(24)}


def _hours_side_by_side(rows: DataFrame, is_hour: str, *keys: str) -> DataFrame:
    """Sums of ``intensidad`` per ``keys`` with the 24 hours of a day in columns: ``h00, has_h00 .. h23, has_h23``.

    ``is_hour`` is the SQL condition for a row of one hour, with ``{}`` for its
    number.  ``has_h00`` is NULL when the hour has no row; one whose rows are all
    NULL has a NULL sum.  A sensor has one row per day instead of 24, which is
    what grouping and shuffling cost.
    """
    hours = [(name, is_hour.format(hour)) for hour, name in HOUR_COLUMNS.items()]
    sums = [F.expr(f"sum(intensidad) FILTER (WHERE {condition})").alias(name) for name, condition in hours]
    found = [F.expr(f"any(true) FILTER (WHERE {condition})").alias(f"has_{name}") for name, condition in hours]
    return rows.groupBy(*keys).agg(*sums, *found)


def _hours_apart(days: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``_hours_side_by_side`` as one row per hour: ``keys, hora, intensidad``."""
    hours = [
        F.struct(hour_of_text(F.lit(f"{hour:02d}")).alias("hora"), F.col(name).alias("intensidad"), F.col(f"has_{name}").alias("found"))
        for hour, name in HOUR_COLUMNS.items()
    ]
    return days.select(*keys, F.inline(F.array(*hours))).where("found").select(*keys, "hora", "intensidad")


def _hour_text_sums(readings: DataFrame, *keys: str) -> DataFrame:
    """Hourly sums of rows with error ``N`` per ``keys``, sensor and the raw date text, as ``_hours_side_by_side``.

    Grouping by the raw text (which maps one to one to a valid date) lets the
    date be parsed once per sensor day after the aggregation instead of once per
    reading.
    """
    valid = readings.where(F.col("error") == VALID_ERROR)
    times = valid.select(*keys, "identif", day_text("fecha").alias("day_text"), hour_text("fecha").alias("hour_text"), "intensidad")
    return _hours_side_by_side(times, "hour_text = '{:02d}'", *keys, "identif", "day_text")


def _parsed_hours(sums: DataFrame, *keys: str) -> DataFrame:
    """One row per sensor hour with the date of its text; days without a real date are dropped."""
    # Expanding an array of one keeps the planner from moving the check, and so the parsing, to every single reading.
    dated = sums.select("*", F.inline(F.array(F.struct(date_of_text("day_text").alias("fecha"))))).where(F.col("fecha").isNotNull())
    return _hours_apart(dated, *keys, "identif", "fecha")


def sensor_hours(readings: DataFrame) -> DataFrame:
    """Hourly intensity per sensor: ``identif, fecha, hora, intensidad``.

    Only rows with error exactly ``N`` and a reading time starting with a real
    date and an hour 00-23 count.  The sum ignores NULL readings, is NaN when
    any reading is NaN and NULL when all are NULL; repeated rows count again.
    Partial hours are not scaled.
    """
    return _parsed_hours(_hour_text_sums(readings))


def sensor_hours_by_file(readings: DataFrame) -> DataFrame:
    """``sensor_hours`` of each delivered file apart: ``archivo, identif, fecha, hora, intensidad``."""
    return _parsed_hours(_hour_text_sums(readings, "archivo"), "archivo")


def sensor_days(readings: DataFrame) -> DataFrame:
    """``sensor_hours`` with the hours of a day side by side: ``identif, day_text, h00 .. h23``.

    An hour without a sum is NULL.  The day is still the text of the readings,
    real date or not.  A sensor has one row per day instead of 24, which is what
    grouping, shuffling and joining cost for every further step.
    """
    valid = readings.where(F.col("error") == VALID_ERROR)
    times = valid.select("identif", day_text("fecha").alias("day_text"), hour_text("fecha").alias("hour_text"), "intensidad")
    # With a filter a reading changes only the sum of its own hour; a conditional value would go through all 24.
    return times.groupBy("identif", "day_text").agg(
        *[F.expr(f"sum(intensidad) FILTER (WHERE hour_text = '{hour:02d}')").alias(name) for hour, name in HOUR_COLUMNS.items()]
    )


def merge_sensor_hours(parts: DataFrame) -> DataFrame:
    """Sensor hours from sums over parts of the readings; NaN and NULL carry through as in one sum over all of them."""
    return parts.groupBy("identif", "fecha", "hora").agg(F.sum("intensidad").alias("intensidad"))


def readings_between(readings: DataFrame, first: str, last: str) -> DataFrame:
    """Readings whose time text starts with a day from ``first`` to ``last`` (``yyyy-MM-dd``, inclusive).

    Such texts sort like their dates, so this is a plain range on the stored
    column, which Parquet statistics can use to skip row groups.
    """
    after = (datetime.date.fromisoformat(last) + datetime.timedelta(days=1)).isoformat()
    return readings.where((F.col("fecha") >= first) & (F.col("fecha") < after))


def sensor_hours_by_period(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Hourly sums per file period: ``periodo, identif, fecha, hora, hora_label, intensidad``.

    A late reading keeps its file's period, so one sensor hour can appear under
    two periods.  Rows of files missing from the manifest are dropped.

    Readings are first summed per file, sensor and hour (partial aggregation
    absorbs a hot sensor or file), and only those sums meet the manifest, so
    the raw readings are never shuffled by file name.

    The rows are balanced by period, ready for a partitioned write: that is done
    while a sensor day is still one row, before its hours are taken apart.
    """
    per_file = sensor_hours_by_file(readings)
    periods = broadcast_if_small(files.select("archivo", "periodo"))
    keys = ("periodo", "identif", "fecha")
    days = _hours_side_by_side(per_file.join(periods, "archivo", "inner"), "hora = {}", *keys)
    hours = _hours_apart(days.hint("rebalance", F.col("periodo")), *keys)
    return hours.select(*keys, "hora", hour_label("hora").alias("hora_label"), "intensidad")


def measured(hours: DataFrame) -> DataFrame:
    """Sensor hours whose intensity is neither NULL nor NaN."""
    return hours.where(F.col("intensidad").isNotNull() & ~F.isnan("intensidad"))


def lookup_keys(sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(code, district)`` and ``(id, district)`` pairs of sensors with a district."""
    located = sensors.where(F.col("distrito").isNotNull())
    by_code = located.select(F.col("cod_cent").alias("code_key"), F.col("distrito").alias("code_distrito")).distinct()
    by_id = located.select(F.col("id").alias("id_key"), F.col("distrito").alias("id_distrito")).distinct()
    return by_code, by_id


def lookup_key_list(sensors: DataFrame) -> DataFrame:
    """The lookup keys as one table: ``key_kind, key, distrito, keys_in_district``.

    ``key_kind`` is ``code`` (the sensor code) or ``id`` (the numeric id as
    decimal text).  Repeated lookup rows give one row.
    """
    by_code, by_id = lookup_keys(sensors)
    keys = by_code.select(
        F.lit("code").alias("key_kind"), F.col("code_key").alias("key"), F.col("code_distrito").alias("distrito")
    ).unionByName(
        by_id.select(
            F.lit("id").alias("key_kind"), F.col("id_key").cast("string").alias("key"), F.col("id_distrito").alias("distrito")
        )
    )
    counts = keys.groupBy("key_kind", "distrito").agg(F.count("*").alias("keys_in_district"))
    return keys.join(counts, ["key_kind", "distrito"]).select("key_kind", "key", "distrito", "keys_in_district")


def district_conflicts(sensors: DataFrame) -> DataFrame:
    """Lookup keys listed under more than one district: ``key_kind, key, n_districts, districts``.

    Such a key places its sensor hours in every listed district, so these rows
    are the ones to review in the lookup.
    """
    keys = lookup_key_list(sensors)
    return (
        keys.groupBy("key_kind", "key")
        .agg(F.count("*").alias("n_districts"), F.sort_array(F.collect_list("distrito")).alias("districts"))
        .where(F.col("n_districts") > 1)
    )


def with_districts(rows: DataFrame, sensors: DataFrame) -> DataFrame:
    """Attach every matching district, ``distrito``, to each row of a sensor, code first, numeric id second.

    A row matches every distinct district listed for its code; only
    when there is none does it match the districts listed for its numeric id
    (the identifier read as an integer).  Rows that match neither keep a NULL
    ``distrito``.  Both lookups are joined in one pass over the rows.

    Most sensors report by code, so the numeric reading of their identifier is
    NULL.  The second join also hashes a number made from the identifier, which
    keeps those rows spread over all tasks.  An identifier with a letter is never
    tried as a number: a failed try costs more than all other work on its row.
    """
    by_code, by_id = lookup_keys(sensors)
    number = F.when(~F.col("identif").rlike("[A-Za-z]"), F.col("identif").try_cast("bigint"))
    spread = F.coalesce(number, F.xxhash64("identif"))
    step = rows.join(by_code, F.col("identif") == F.col("code_key"), "left")
    step = step.join(
        by_id,
        F.col("code_distrito").isNull() & (spread == F.col("id_key")) & number.isNotNull(),
        "left",
    )
    return step.select(*rows.columns, F.coalesce("code_distrito", "id_distrito").alias("distrito"))


def resolve_districts(hours: DataFrame, sensors: DataFrame) -> DataFrame:
    """Measured sensor hours with their districts as in ``with_districts``: ``identif, fecha, hora, distrito, intensidad``."""
    return with_districts(measured(hours), sensors).select("identif", "fecha", "hora", "distrito", "intensidad")


def locate(hours: DataFrame, sensors: DataFrame) -> DataFrame:
    """Located sensor hours: ``identif, fecha, hora, distrito, intensidad``; one row per district."""
    return resolve_districts(hours, sensors).where(F.col("distrito").isNotNull())


def unlocated(hours: DataFrame, sensors: DataFrame) -> DataFrame:
    """Measured sensor hours that match no sensor by code or by id: ``identif, fecha, hora, intensidad``."""
    return (
        resolve_districts(hours, sensors)
        .where(F.col("distrito").isNull())
        .select("identif", "fecha", "hora", "intensidad")
    )


def located_count(located: DataFrame) -> DataFrame:
    """Rows per district plus a total row with a NULL district, which is 0 when nothing is located."""
    counts = located.groupBy("distrito").agg(F.count("*").alias("n"))
    total = F.struct(F.lit(None).cast("bigint").alias("distrito"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return counts.agg(F.concat(F.collect_list(F.struct("distrito", "n")), F.array(total)).alias("rows")).select(F.inline("rows"))


def district_hour(located: DataFrame) -> DataFrame:
    """Mean sensor-hour intensity per district and hour (0-23).

    Output: ``fecha, hora, distrito, intensidad_mean, intensidad, n_sensor_hours``;
    ``intensidad`` is the mean rounded half up.
    """
    return (
        located.groupBy("fecha", "hora", "distrito")
        .agg(F.avg("intensidad").alias("intensidad_mean"), F.count("*").alias("n_sensor_hours"))
        .select(
            "fecha", "hora", "distrito", "intensidad_mean", round_int("intensidad_mean").alias("intensidad"), "n_sensor_hours"
        )
    )


def district_hour_of_days(days: DataFrame, sensors: DataFrame) -> DataFrame:
    """``district_hour`` of the located hours of ``sensor_days``, with the same columns and rows.

    Dates are parsed once per district day.
    """
    located = with_districts(days, sensors).where(F.col("distrito").isNotNull())
    values = {name: F.nanvl(name, F.lit(None).cast("double")) for name in HOUR_COLUMNS.values()}
    sums = located.groupBy("day_text", "distrito").agg(
        *[F.sum(value).alias(name) for name, value in values.items()],
        *[F.count(value).alias(f"n_{name}") for name, value in values.items()],
    )
    # Expanding an array of one keeps the planner from moving the check, and so the parsing, to every single reading.
    dated = sums.select("*", F.inline(F.array(F.struct(date_of_text("day_text").alias("fecha"))))).where(F.col("fecha").isNotNull())
    hours = [
        F.struct(
            F.lit(hour).alias("hora"),
            (F.col(name) / F.col(f"n_{name}")).alias("intensidad_mean"),
            F.col(f"n_{name}").alias("n_sensor_hours"),
        )
        for hour, name in HOUR_COLUMNS.items()
    ]
    rows = dated.select("fecha", "distrito", F.inline(F.array(*hours))).where(F.col("n_sensor_hours") > 0)
    return rows.select(
        "fecha", "hora", "distrito", "intensidad_mean", round_int("intensidad_mean").alias("intensidad"), "n_sensor_hours"
    )


def district_day(located: DataFrame) -> DataFrame:
    """Mean hourly intensity per district and day, truncated to an integer: ``fecha, distrito, intensidad, n_hours``."""
    return located.groupBy("fecha", "distrito").agg(
        F.avg("intensidad").try_cast("int").alias("intensidad"), F.count("*").alias("n_hours")
    ).select("fecha", "distrito", "intensidad", "n_hours")


def reporting_report(readings: DataFrame) -> DataFrame:
    """Per sensor: readings received, rejected and why, hours covered, first and last valid start.

    Two aggregations instead of a distinct count: the first groups by sensor
    and valid hour (NULL for rejected rows) and counts per reason, so a hot
    sensor is reduced to at most one row per hour before the second groups by
    sensor alone.
    """
    date, hour = reading_date("fecha"), reading_hour("fecha")
    ok_error = F.coalesce(F.col("error") == VALID_ERROR, F.lit(False))
    ok_time = date.isNotNull() & hour.isNotNull()
    valid = ok_error & ok_time
    start = F.when(valid, reading_start("fecha"))
    per_hour = readings.groupBy(
        "identif", F.when(valid, date).alias("valid_date"), F.when(valid, hour).alias("valid_hour")
    ).agg(
        F.count("*").alias("readings"),
        F.count(F.when(~ok_error, 1)).alias("bad_error"),
        F.count(F.when(ok_error & ~ok_time, 1)).alias("bad_fecha"),
        F.count(F.when(F.isnan("intensidad"), 1)).alias("nan_readings"),
        F.count(F.when(F.col("intensidad").isNull(), 1)).alias("null_readings"),
        F.min(start).alias("first_fecha"),
        F.max(start).alias("last_fecha"),
    )
    return per_hour.groupBy("identif").agg(
        *[F.sum(c).alias(c) for c in ("readings", "bad_error", "bad_fecha", "nan_readings", "null_readings")],
        F.count("valid_date").alias("valid_hours"),
        F.min("first_fecha").alias("first_fecha"),
        F.max("last_fecha").alias("last_fecha"),
    )


def late_readings(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Readings whose date lies outside the month of their file's period.

    Output: one row per file and reading date with ``n`` rows: ``archivo, periodo, fecha, n``.
    """
    periods = broadcast_if_small(files.select("archivo", "periodo", period_month("periodo").alias("period_month")))
    per_day = (
        readings.select("archivo", reading_date("fecha").alias("fecha"))
        .where(F.col("fecha").isNotNull())
        .groupBy("archivo", "fecha")
        .agg(F.count("*").alias("n"))
    )
    return (
        per_day.join(periods, "archivo", "inner")
        .where(F.trunc("fecha", "month") != F.col("period_month"))
        .select("archivo", "periodo", "fecha", "n")
    )


def peak_hour(hours: DataFrame) -> DataFrame:
    """Per sensor, the hour of day with the greatest mean hourly sum; ties go to the earliest hour.

    The means of all 24 hours lie side by side, so the days of a sensor are
    combined in one aggregation that shuffles at most one row per sensor and
    task.  Output: ``identif, peak_hour, mean_intensity, days``.
    """
    sums = measured(hours).groupBy("identif").agg(
        *[F.expr(f"sum(intensidad) FILTER (WHERE hora = {hour})").alias(name) for hour, name in HOUR_COLUMNS.items()],
        *[F.expr(f"count(*) FILTER (WHERE hora = {hour})").alias(f"n_{name}") for hour, name in HOUR_COLUMNS.items()],
    )
    means = [
        F.when(
            F.col(f"n_{name}") > 0,
            F.struct(
                (F.col(name) / F.col(f"n_{name}")).alias("mean_intensity"), F.lit(-hour).alias("neg_hour"), F.col(f"n_{name}").alias("days")
            ),
        )
        for hour, name in HOUR_COLUMNS.items()
    ]
    best = sums.select("identif", F.greatest(*means).alias("best"))
    return best.select(
        "identif",
        (-F.col("best.neg_hour")).alias("peak_hour"),
        F.col("best.mean_intensity").alias("mean_intensity"),
        F.col("best.days").alias("days"),
    )


def intensity_anomalies(hours: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Sensor hours whose z-score against the sensor's mean for that hour of day exceeds ``threshold``.

    Uses the population standard deviation; hours of a sensor whose level never
    varies are not flagged.  Output: ``identif, fecha, hora, intensidad, z``.
    """
    m = measured(hours)
    usual = m.groupBy("identif", "hora").agg(
        F.avg("intensidad").alias("mean"), F.stddev_pop("intensidad").alias("sd")
    ).hint("shuffle_hash")
    z = (F.col("intensidad") - F.col("mean")) / F.col("sd")
    return (
        m.join(usual, ["identif", "hora"])
        .where(F.col("sd") > 0)
        .select("identif", "fecha", "hora", "intensidad", z.alias("z"))
        .where(F.abs("z") > threshold)
    )


def silent_sensors(heard: DataFrame, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` hours without a reading, from one row per sensor hour that has any.

    A silence lies after a sensor's first hour and lasts at most to the latest
    hour of any sensor.  Output: ``identif, start_fecha, start_hora, hours,
    ended``; ``ended`` is false while the sensor is still silent.  Each window
    orders one row per hour of a sensor, however many readings it sent.
    """
    hours = heard.select("identif", (F.unix_date("fecha").cast("bigint") * 24 + F.col("hora")).alias("t"))
    latest = hours.agg(F.max("t")).first()[0]
    following = F.lead("t").over(Window.partitionBy("identif").orderBy("t"))
    gaps = hours.select("identif", (F.col("t") + 1).alias("start"), following.alias("next"))
    length = F.coalesce("next", F.lit(latest) + 1) - F.col("start")
    return gaps.where(length >= min_hours).select(
        "identif",
        F.date_from_unix_date(F.floor(F.col("start") / 24).cast("int")).alias("start_fecha"),
        F.pmod("start", F.lit(24)).cast("int").alias("start_hora"),
        length.cast("bigint").alias("hours"),
        F.col("next").isNotNull().alias("ended"),
    )
