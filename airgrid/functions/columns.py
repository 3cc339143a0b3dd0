"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation and behave the same with ANSI mode on and in any session time
zone (dates and zone-less timestamps only).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.sources.schemas import MONTH_ABBREVIATIONS, WEATHER_PATH_FORMAT


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- traffic time


def day_text(fecha: str | Column) -> Column:
    """The date part of a traffic reading time: its first 10 characters."""
    return F.substring(col(fecha), 1, 10)


def hour_text(fecha: str | Column) -> Column:
    """The hour part of a traffic reading time: characters 12 and 13 (character 11 may be a space or ``T``)."""
    return F.substring(col(fecha), 12, 2)


def date_of_text(text: str | Column) -> Column:
    """A real ``yyyy-MM-dd`` date, else NULL.

    The shape check keeps the format strict (four-digit year, two-digit month
    and day); the cast then rejects impossible dates such as 2013-02-31.
    """
    t = col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def hour_of_text(text: str | Column) -> Column:
    """A two-digit clock hour 00-23, else NULL."""
    t = col(text)
    hour = t.try_cast("int")
    return F.when(t.rlike(r"^[0-9]{2}$") & (hour <= 23), hour)


def reading_date(fecha: str | Column) -> Column:
    """Date of a traffic reading time: the first 10 characters as a real ``yyyy-MM-dd`` date, else NULL."""
    return date_of_text(day_text(fecha))


def reading_hour(fecha: str | Column) -> Column:
    """Clock hour of a traffic reading time: characters 12 and 13 as an hour 00-23, else NULL."""
    return hour_of_text(hour_text(fecha))


def reading_start(fecha: str | Column) -> Column:
    """Start of a valid traffic reading as a zone-less timestamp with seconds.

    Minutes and seconds come from characters 15-16 and 18-19 when they hold a
    two-digit value below 60, otherwise they count as zero.
    """

    def part(pos: int) -> Column:
        text = F.substring(col(fecha), pos, 2)
        value = text.try_cast("int")
        return F.when(text.rlike(r"^[0-5][0-9]$"), value).otherwise(F.lit(0))

    return reading_date(fecha).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), reading_hour(fecha), part(15), part(18).cast("decimal(8,6)")
    )


def hour_label(hour: str | Column) -> Column:
    """Hour as ``HH:00`` text."""
    return F.format_string("%02d:00", col(hour))


def hour_index(fecha: str | Column, hora: str | Column) -> Column:
    """Hours since 1970-01-01 of an hour label, so that consecutive labels differ by one.

    Air hours run 1 to 24, so hour 24 of a day and hour 1 of the next are adjacent.
    """
    return F.unix_date(col(fecha)).cast("bigint") * 24 + col(hora)


def label_date(index: str | Column) -> Column:
    """Date of an air hour label from its ``hour_index`` (hours 1 to 24)."""
    return F.date_from_unix_date(F.floor((col(index) - 1) / 24).cast("int"))


def label_hour(index: str | Column) -> Column:
    """Hour 1 to 24 of an air hour label from its ``hour_index``."""
    return (F.pmod(col(index) - 1, F.lit(24)) + 1).cast("int")


# ---------------------------------------------------------------- dates


def expand_year(year: str | Column) -> Column:
    """A two-character year gets ``20`` in front; any other text is kept."""
    y = F.trim(col(year))
    return F.when(F.length(y) == 2, F.concat(F.lit("20"), y)).otherwise(y)


def assemble_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Date from year, month and day text; NULL when any part is NULL or the date is impossible."""
    y = expand_year(year).try_cast("int")
    m = F.trim(col(month)).try_cast("int")
    d = F.trim(col(day)).try_cast("int")
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def iso_weekday(date: str | Column) -> Column:
    """ISO day of the week: 1 for Monday to 7 for Sunday."""
    return (F.weekday(col(date)) + 1).cast("int")


def month_start(date: str | Column) -> Column:
    return F.trunc(col(date), "month")


def period_month(periodo: str | Column) -> Column:
    """First day of the month a file period label names.

    Labels are ``MM-yyyy`` or a Spanish month abbreviation, an underscore and
    the year (``dic_2012``).
    """
    p = F.lower(F.trim(col(periodo)))
    year = F.regexp_extract(p, r"([0-9]{4})$", 1).try_cast("int")
    numeric = F.regexp_extract(p, r"^([0-9]{1,2})-[0-9]{4}$", 1)
    named = F.regexp_extract(p, r"^([a-z]+)_[0-9]{4}$", 1)
    month_of_name = F.coalesce(
        *[F.when(named == F.lit(name), F.lit(i + 1)) for i, name in enumerate(MONTH_ABBREVIATIONS)]
    )
    month = F.when(numeric != "", numeric.try_cast("int")).otherwise(month_of_name)
    return F.when(month.between(1, 12) & year.isNotNull(), F.make_date(year, month, F.lit(1)))


def period_year(periodo: str | Column) -> Column:
    """The year a period label ends with: its last four characters as an integer."""
    return F.substring(col(periodo), -4, 4).try_cast("int")


# ---------------------------------------------------------------- numbers


def decimal_comma(text: str | Column) -> Column:
    """Number written with a decimal comma: every comma becomes a point; unreadable text is NULL."""
    return F.regexp_replace(col(text), ",", ".").try_cast("double")


def decimal_comma_int(text: str | Column) -> Column:
    """As ``decimal_comma``, with the decimals cut off."""
    return decimal_comma(text).try_cast("int")


def round_half_up(value: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (half up for the non-negative values here)."""
    return F.round(col(value), scale)


def round_int(value: str | Column) -> Column:
    return F.round(col(value)).try_cast("int")


def truncate_int(value: str | Column) -> Column:
    """Numeric text or number to an integer, toward zero; unreadable values are NULL."""
    return col(value).try_cast("double").try_cast("int")


def clamped_class(value: str | Column, width: float, top: int) -> Column:
    """Class ``floor(value / width)`` clamped to ``0..top``; NULL stays NULL."""
    v = col(value)
    cls = F.least(F.lit(top), F.greatest(F.lit(0), F.floor(v / F.lit(width))))
    return F.when(v.isNotNull(), cls).cast("int")


# ---------------------------------------------------------------- weather requests


def request_path(station: str | Column, day: str | Column) -> Column:
    """Request path of the daily weather service for one station and day."""
    d = F.date_format(col(day), "yyyy-MM-dd")
    return F.format_string(WEATHER_PATH_FORMAT, d, d, col(station))


def day_range(start: str | Column, end: str | Column) -> Column:
    """Array of the days in ``[start, end)``; empty when ``end <= start``."""
    s, e = col(start), col(end)
    return F.when(e > s, F.sequence(s, F.date_sub(e, 1))).otherwise(F.array().cast("array<date>"))


def day_range_inclusive(start: str | Column, end: str | Column) -> Column:
    """Array of the days in ``[start, end]``; empty when ``end < start``."""
    s, e = col(start), col(end)
    return F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
