"""Parser of air-quality lines, fixed width and CSV, in one pass.

An air-quality line holds one station, pollutant and day: nine header fields,
then 24 hourly values, each followed by a validity flag.  Files come in two
forms that share this field order:

- fixed width: 164 characters, header widths 2,3,3,2,2,2,2,2,2 from position 1,
  then for hour ``h`` a 5-character value at ``21 + 6 (h - 1)`` and the flag
  right after it;
- CSV (separator ``,``): the same 57 fields, a 4-digit year and unpadded
  values, with a header line.

Both forms are parsed by one ``select`` whose field positions come from the
layout constants, so each line is read once whatever the form and however
many pollutants or hours a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions.columns import assemble_date, period_year
from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.schemas import (
    AIR_CSV_FIELDS,
    AIR_FIRST_VALUE_POSITION,
    AIR_FIXED_LINE_LENGTH,
    AIR_HEADER_WIDTHS,
    AIR_HOUR_STRIDE,
    AIR_HOURS,
    AIR_LAST_EXCLUDED_YEAR,
    AIR_VALUE_WIDTH,
    POLLUTANTS,
    VALID_FLAG,
)

HEADER_FIELDS = ("province", "municipality", "station_code", "pollutant_code", "technique", "period", "year", "month", "day")


def file_loads(last_excluded_year: int = AIR_LAST_EXCLUDED_YEAR) -> Column:
    """Whether a file of the manifest loads: every traffic file, and air files of later periods."""
    return F.when(F.col("tipo") == "aire", F.coalesce(period_year("periodo") > last_excluded_year, F.lit(False))).otherwise(
        F.lit(True)
    )


def loading_air_lines(lines: DataFrame, files: DataFrame, last_excluded_year: int | None = AIR_LAST_EXCLUDED_YEAR) -> DataFrame:
    """Lines of files whose period label ends in a year after ``last_excluded_year`` (``None``: of all files).

    Adds ``is_csv`` from the file's separator.  Lines of files missing from the
    manifest have no period and do not load.  The manifest holds one row per
    delivered file; it is filtered, then broadcast when its size allows, since a
    shuffle on the file name would put each (possibly huge) file in one task.
    """
    if last_excluded_year is not None:
        files = files.where(period_year("periodo") > last_excluded_year)
    loading = files.select("archivo", (F.col("separador") == ",").alias("is_csv"))
    return lines.join(broadcast_if_small(loading), "archivo", "inner")


def _fixed_fields() -> Column:
    """The 57 fields of a fixed-width line, cut by the layout into an array of text."""
    fields, pos = [], 1
    for width in AIR_HEADER_WIDTHS:
        fields.append(F.substring("linea", pos, width))
        pos += width
    for h in range(1, AIR_HOURS + 1):
        value_pos = AIR_FIRST_VALUE_POSITION + AIR_HOUR_STRIDE * (h - 1)
        fields.append(F.substring("linea", value_pos, AIR_VALUE_WIDTH))
        fields.append(F.substring("linea", value_pos + AIR_VALUE_WIDTH, 1))
    return F.array(*fields)


def parse_air_lines(lines: DataFrame) -> DataFrame:
    """Parse loading lines (with ``is_csv``) into one row per line.

    Both layouts are first cut into the same array of 57 text fields (split at
    commas, or cut at the fixed positions), so everything after that is one
    code path.  Output columns: ``archivo, num_linea, linea, is_csv, is_header,
    n_fields, station, pollutant, fecha, fields``:

    - ``station`` joins the first three fields (8 characters);
    - ``pollutant`` is the fourth field as an integer;
    - ``fecha`` is the date of year, month and day (a two-character year gets
      ``20`` in front), NULL when impossible;
    - ``fields`` keeps the cut fields for ``hourly_readings``.
    """
    is_csv = F.col("is_csv")
    # Exploding an array of one keeps the planner from repeating the cut for every field read below.
    cut = lines.select(
        "archivo",
        "num_linea",
        "linea",
        "is_csv",
        F.explode(F.array(F.when(is_csv, F.split(F.col("linea"), ",")).otherwise(_fixed_fields()))).alias("fields"),
    )

    def field(index: int) -> Column:
        return F.try_element_at(F.col("fields"), F.lit(index))

    province, municipality, station_code, pollutant_code, _tech, _period, year, month, day = (
        field(i) for i in range(1, len(AIR_HEADER_WIDTHS) + 1)
    )
    first_numeric = F.trim(province).try_cast("int").isNotNull()
    return cut.select(
        "archivo",
        "num_linea",
        "linea",
        "is_csv",
        (is_csv & ~first_numeric).alias("is_header"),
        F.when(is_csv, F.size("fields")).otherwise(F.length("linea")).alias("n_fields"),
        F.concat(province, municipality, station_code).alias("station"),
        F.trim(pollutant_code).try_cast("int").alias("pollutant"),
        assemble_date(year, month, day).alias("fecha"),
        "fields",
    )


def is_short() -> Column:
    """A fixed-width line under 164 characters or a CSV line under 57 fields."""
    limit = F.when(F.col("is_csv"), F.lit(AIR_CSV_FIELDS)).otherwise(F.lit(AIR_FIXED_LINE_LENGTH))
    return F.col("n_fields") < limit


def day_rows(lines: DataFrame, files: DataFrame, last_excluded_year: int | None = AIR_LAST_EXCLUDED_YEAR) -> DataFrame:
    """Parsed day rows of loading files, header lines and impossible dates dropped, all pollutants."""
    parsed = parse_air_lines(loading_air_lines(lines, files, last_excluded_year))
    return parsed.where(~F.col("is_header") & F.col("fecha").isNotNull())


def _reading(hora: Column, invalid: str) -> tuple[Column, Column]:
    """Masked value and flag of one hour, from the fields of its line."""
    flag = F.try_element_at(F.col("fields"), hora * 2 + 9)
    value = F.trim(F.try_element_at(F.col("fields"), hora * 2 + 8)).try_cast("double")
    return F.when(flag.isNotNull() & (flag != F.lit(VALID_FLAG)), F.lit(0.0 if invalid == "zero" else None)).otherwise(value), flag


def with_day_values(days: DataFrame, pollutants: tuple[int, ...] = tuple(POLLUTANTS)) -> DataFrame:
    """Day rows as ``station, pollutant, fecha, values``: the 24 masked values of each line, invalid ones as 0."""
    values = F.transform(F.sequence(F.lit(1), F.lit(AIR_HOURS)), lambda hora: _reading(hora, "zero")[0])
    days = days.where(F.col("pollutant").isin(list(pollutants)))
    return days.select("station", F.col("pollutant").cast("int").alias("pollutant"), "fecha", values.alias("values"))


def hourly_readings(
    days: DataFrame, pollutants: tuple[int, ...] | None = tuple(POLLUTANTS), invalid: str = "zero",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Day rows to one row per line and hour: ``station, pollutant, fecha, hora, value, flag``.

    Hour ``h`` takes field ``8 + 2h`` as its value and ``9 + 2h`` as its flag.
    ``value`` is the trimmed field as a number (blank is NULL).  A reading is
    invalid when its flag is present and not exactly ``V`` (an empty flag, from
    a short fixed-width line, included): it counts as 0, or as NULL with
    ``invalid="null"``.  A missing CSV field gives NULL value and flag.
    Repeated lines repeat rows.  ``pollutants`` keeps only those codes
    (``None`` keeps all); ``keep`` names further columns of the day rows to keep.
    """
    if invalid not in ("zero", "null"):
        raise ValueError(f"invalid must be 'zero' or 'null', not {invalid!r}")
    if pollutants is not None:
        days = days.where(F.col("pollutant").isin(list(pollutants)))
    hours = days.select(
        *keep, "station", "pollutant", "fecha", "fields", F.explode(F.sequence(F.lit(1), F.lit(AIR_HOURS))).alias("hora")
    )
    masked, flag = _reading(F.col("hora"), invalid)
    return hours.select(
        *keep,
        "station",
        F.col("pollutant").cast("int").alias("pollutant"),
        "fecha",
        F.col("hora").cast("int").alias("hora"),
        masked.alias("value"),
        flag.alias("flag"),
    )
