"""Weather: triage of stored service responses, daily records and request planning.

The daily weather service answers each request with an envelope (a status)
and, on success, a payload: a JSON array holding the day's record, with
numbers written as text with a decimal comma.  Responses are stored as rows,
so planning, retrying and parsing are all table operations: the request grid
is generated per station with ``sequence`` (no join), the latest response per
station and day is a ``max_by`` aggregation (partial, so repeated requests of
one hot station day combine before the shuffle), and districts get their
station's record through an equi-join with the district mapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from airgrid.functions.columns import (
    date_of_text,
    day_range,
    day_range_inclusive,
    decimal_comma,
    decimal_comma_int,
    month_start,
    request_path,
)
from airgrid.operators.nearest import degrees, nearest, unit_vector
from airgrid.sources.schemas import WEATHER_VALUE_FIELDS
from airgrid.sources.sinks import materialize

RECORDS = ArrayType(MapType(StringType(), StringType()))
OUTCOMES = ("ok", "retry", "missing", "error")


def _status(envelope: Column) -> Column:
    parsed = F.from_json(envelope, "estado string")
    return parsed["estado"].try_cast("int")


def first_record(payload: str | Column) -> Column:
    """First JSON object of a payload array, as a map of text; NULL when there is none or it is unreadable."""
    arr = F.from_json(F.col(payload) if isinstance(payload, str) else payload, RECORDS)
    return F.try_element_at(F.filter(arr, lambda x: x.isNotNull()), F.lit(1))


def triage(responses: DataFrame) -> DataFrame:
    """Classify each stored response: adds ``estado`` and ``outcome``.

    Status 200 with a payload array holding at least one object is ``ok``; 200
    with a NULL, unreadable or empty payload is ``missing``; 400 and 429 are
    ``retry``; 404 is ``missing``; any other status, or an unreadable envelope,
    is ``error``.  Also adds ``record``, the first payload object of ``ok`` rows.
    """
    estado = _status(F.col("envelope"))
    record = first_record("payload")
    with_status = responses.withColumn("estado", estado).withColumn("record", F.when(F.col("estado") == 200, record))
    outcome = (
        F.when((F.col("estado") == 200) & F.col("record").isNotNull(), F.lit("ok"))
        .when(F.col("estado") == 200, F.lit("missing"))
        .when(F.col("estado").isin(400, 429), F.lit("retry"))
        .when(F.col("estado") == 404, F.lit("missing"))
        .otherwise(F.lit("error"))
    )
    return with_status.withColumn("outcome", outcome)


def triage_report(responses: DataFrame) -> DataFrame:
    """``indicativo, fecha, solicitado, estado, outcome`` for every response, repeats included."""
    return triage(responses).select("indicativo", "fecha", "solicitado", "estado", "outcome")


def latest_ok_records(responses: DataFrame) -> DataFrame:
    """The record of the latest ``ok`` response per station and day: ``indicativo, fecha, solicitado, record``."""
    ok = triage(responses).where(F.col("outcome") == "ok")
    return ok.groupBy("indicativo", "fecha").agg(
        F.max_by(F.struct("solicitado", "record"), F.col("solicitado")).alias("latest")
    ).select("indicativo", "fecha", F.col("latest.solicitado").alias("solicitado"), F.col("latest.record").alias("record"))


def record_values(record: str | Column) -> list[Column]:
    """Typed values of a daily record: the five weather numbers as doubles and ``altitud`` as an integer."""
    r = F.col(record) if isinstance(record, str) else record
    return [decimal_comma(r[name]).alias(name) for name in WEATHER_VALUE_FIELDS] + [
        decimal_comma_int(r["altitud"]).alias("altitud")
    ]


def daily_weather(responses: DataFrame) -> DataFrame:
    """One parsed daily record per station and day with an ``ok`` response.

    Output: ``indicativo, fecha, tmax, tmed, tmin, velmedia, prec, altitud``.
    """
    return latest_ok_records(responses).select("indicativo", "fecha", *record_values("record"))


# A stored daily record with the time of its request, so that the latest of several is their maximum.
STORED_DAY = (
    "struct<solicitado: timestamp_ntz, tmax: double, tmed: double, tmin: double, velmedia: double, prec: double, altitud: int>"
)


def requested_days(responses: DataFrame) -> DataFrame:
    """``indicativo, fecha, day``: the daily record of ``daily_weather`` as a ``STORED_DAY``."""
    return latest_ok_records(responses).select("indicativo", "fecha", F.struct("solicitado", *record_values("record")).alias("day"))


def ok_records(responses: DataFrame) -> DataFrame:
    """Every ``ok`` response, repeats and retries included, with its first record as compact JSON.

    Output: ``indicativo, fecha, solicitado, record``.  The record keeps the
    payload's keys and values as they were sent.
    """
    t = triage(responses).where(F.col("outcome") == "ok")
    objects = F.from_json("payload", ArrayType(StringType()))
    raw = F.try_element_at(F.filter(objects, lambda x: x.startswith("{")), F.lit(1))
    return t.select("indicativo", "fecha", "solicitado", F.get_json_object(raw, "$").alias("record"))


def value_parse_failures(responses: DataFrame) -> DataFrame:
    """Weather values of the chosen daily records that are absent or not numbers.

    Output: ``indicativo, fecha, field, raw`` (raw is NULL when absent).
    """
    chosen = latest_ok_records(responses)
    entries = F.array(
        *[F.struct(F.lit(name).alias("field"), F.col("record")[name].alias("raw")) for name in WEATHER_VALUE_FIELDS]
    )
    return (
        chosen.select("indicativo", "fecha", F.inline(entries))
        .where(decimal_comma("raw").isNull())
        .select("indicativo", "fecha", "field", "raw")
    )


def district_days(daily: DataFrame, mapping: DataFrame) -> DataFrame:
    """Copy each station's daily record to every district it serves.

    Output: ``distrito, fecha, indicativo, tmax, tmed, tmin, velmedia, prec, altitud``.
    Repeated mapping rows are copies and count once.
    """
    served = mapping.select("distrito", F.col("identificador").alias("indicativo")).distinct()
    return daily.join(served, "indicativo", "inner").select(
        "distrito", "fecha", "indicativo", *WEATHER_VALUE_FIELDS, "altitud"
    )


def nearest_district_days(daily: DataFrame, mapping: DataFrame, stations: DataFrame, start: str, end: str) -> DataFrame:
    """The weather of each mapped district on each day of ``[start, end]``, from the nearest station that has any.

    That is the district's own station where it has a record of the day, and
    else the station with a record that lies nearest to it; at equal distance
    the least ``indicativo``.  Own stations without a readable position in the
    catalogue have no neighbours.  Output: as ``district_days``, with
    ``distance_km`` between the two stations; all NULL where no station is found.
    """
    days = day_range_inclusive(F.lit(start).cast("date"), F.lit(end).cast("date"))
    served = mapping.select("distrito", F.col("identificador").alias("own")).distinct().select("*", F.explode(days).alias("fecha"))
    daily = materialize(daily.where(F.col("fecha").between(F.lit(start).cast("date"), F.lit(end).cast("date"))), "daily_weather")
    own = daily.select(F.col("indicativo").alias("own"), "fecha")
    places = stations.select(
        F.col("indicativo").alias("id"),
        unit_vector(degrees(F.col("latitud"), "NS"), degrees(F.col("longitud"), "EW")).alias("position"),
    )
    lacking = served.select("own", "fecha").distinct().join(own, ["own", "fecha"], "left_anti").withColumnRenamed("own", "id")
    others = nearest(lacking.join(places, "id"), own.withColumnRenamed("own", "id").join(places, "id"))
    source = own.select("own", "fecha", F.col("own").alias("indicativo"), F.lit(0.0).alias("distance_km")).union(
        others.select("id", "fecha", "nearest", "km")
    )
    return (
        served.join(source, ["own", "fecha"], "left").join(daily, ["indicativo", "fecha"], "left")
        .select("distrito", "fecha", "indicativo", "distance_km", *WEATHER_VALUE_FIELDS, "altitud")
    )


def month_summary(daily: DataFrame) -> DataFrame:
    """Monthly statistics per station of the parsed daily records."""
    return daily.groupBy("indicativo", month_start("fecha").alias("month")).agg(
        F.count("*").alias("days"),
        F.avg("tmed").alias("mean_tmed"),
        F.max("tmax").alias("max_tmax"),
        F.min("tmin").alias("min_tmin"),
        F.sum("prec").alias("total_prec"),
        F.avg("velmedia").alias("mean_velmedia"),
    )


def select_stations(stations: DataFrame, state: str) -> DataFrame:
    """Catalogue stations of province ``state`` whose name contains it, compared exactly."""
    return stations.where((F.col("provincia") == state) & F.col("nombre").contains(state))


def request_grid(stations: DataFrame, start: str, end: str) -> DataFrame:
    """One request per station and day of ``[start, end)``: ``indicativo, fecha, path``."""
    days = day_range(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return stations.select("indicativo", F.explode(days).alias("fecha")).select(
        "indicativo", "fecha", request_path("indicativo", "fecha").alias("path")
    )


def request_backlog(grid: DataFrame, responses: DataFrame) -> DataFrame:
    """Grid requests without an ``ok`` or ``missing`` response yet.

    Output: ``indicativo, fecha, path, attempts, last_outcome`` where attempts
    counts stored responses (repeats included) and ``last_outcome`` is the
    outcome of the latest one, NULL if never requested.
    """
    history = triage(responses).groupBy("indicativo", "fecha").agg(
        F.count("*").alias("attempts"),
        F.max(F.col("outcome").isin("ok", "missing")).alias("settled"),
        F.max_by("outcome", "solicitado").alias("last_outcome"),
    )
    return (
        grid.join(history, ["indicativo", "fecha"], "left")
        .where(~F.coalesce(F.col("settled"), F.lit(False)))
        .select(
            "indicativo",
            "fecha",
            "path",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            "last_outcome",
        )
    )


def latest_outcomes(responses: DataFrame) -> DataFrame:
    """Outcome of the latest response per station and day: ``indicativo, fecha, outcome``."""
    return triage(responses).groupBy("indicativo", "fecha").agg(F.max_by("outcome", "solicitado").alias("outcome"))


def missing_district_days(
    districts: DataFrame, mapping: DataFrame, weather_days: DataFrame, responses: DataFrame, start: str, end: str
) -> DataFrame:
    """District days of ``[start, end]`` without weather, with the reason.

    ``no_station`` when the district has no mapping, else the outcome of its
    station's latest response that day, or ``not_requested``.
    """
    days = day_range_inclusive(F.lit(start).cast("date"), F.lit(end).cast("date"))
    grid = districts.select("distrito").distinct().select("distrito", F.explode(days).alias("fecha"))
    served = mapping.select("distrito", F.col("identificador").alias("indicativo")).distinct()
    lacking = grid.join(weather_days.select("distrito", "fecha"), ["distrito", "fecha"], "left_anti")
    reason = (
        F.when(F.col("indicativo").isNull(), F.lit("no_station"))
        .otherwise(F.coalesce(F.col("outcome"), F.lit("not_requested")))
    )
    return (
        lacking.join(served, "distrito", "left")
        .join(latest_outcomes(responses), ["indicativo", "fecha"], "left")
        .select("distrito", "fecha", reason.alias("reason"))
    )


def stored_days(records: DataFrame) -> DataFrame:
    """Typed daily rows from stored weather records, without the repeats that appending left.

    ``records`` holds the record fields as text.  Records without a station or
    a real date are left out.  Output: ``indicativo, fecha``, the typed values,
    ``copies`` and ``conflict``, true where a station day has several versions.
    """
    days = records.select("indicativo", date_of_text("fecha").alias("fecha"), *record_values(F.struct("*")))
    versions = (
        days.where(F.col("indicativo").isNotNull() & F.col("fecha").isNotNull())
        .groupBy(*days.columns)
        .agg(F.count("*").alias("copies"))
    )
    station_day = Window.partitionBy("indicativo", "fecha")
    return versions.withColumn("conflict", F.count("*").over(station_day) > 1)
