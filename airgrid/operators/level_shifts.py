"""Change points in a station's level against its neighbours, the sign of a moved or badly calibrated instrument.

Weather and traffic move all stations of a city together, so a station's daily
mean is taken from the median of the others; what stays is its own.  Each series
is then cut where that lowers the squared deviations by more than a penalty.  A
series has one value a day, whatever the number of readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.sources.schemas import VALID_FLAG

CITY_LENGTH = 5  # province and municipality lead the station code
MIN_HOURS = 18
SEGMENTS = "station string, pollutant int, segment int, first_fecha date, last_fecha date, days bigint, level double, shift double"


def relative_levels(readings: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Daily mean of each station and pollutant less the median of the city's other stations: ``station, pollutant, fecha, x``.

    Only days with ``min_hours`` valid hours count, and days without another station are left out.
    """
    hours = readings.where((F.col("flag") == VALID_FLAG) & F.col("value").isNotNull())
    hours = hours.groupBy("station", "pollutant", "fecha", "hora").agg(F.max("value").alias("value"))
    days = hours.groupBy("station", "pollutant", "fecha").agg(F.avg("value").alias("mean"), F.count("*").alias("hours")).where(F.col("hours") >= min_hours)
    city = days.groupBy(F.substring("station", 1, CITY_LENGTH).alias("city"), "pollutant", "fecha")
    members = city.agg(F.sort_array(F.collect_list(F.struct("mean", "station"))).alias("members"))  # the stations of one city
    own = members.select("pollutant", "fecha", "members", F.explode("members").alias("own"))
    others = F.filter("members", lambda m: m["station"] != F.col("own.station"))
    own = own.select("own.station", "own.mean", "pollutant", "fecha", others["mean"].alias("others")).where(F.size("others") > 0)
    middle = lambda shift: F.get("others", F.floor((F.size("others") - shift) / 2).cast("int"))
    return own.select("station", "pollutant", "fecha", (F.col("mean") - (middle(1) + middle(0)) / 2).alias("x"))


def cut_points(x: np.ndarray, penalty: float) -> list[int]:
    """Starts of the segments with the least squared deviations plus ``penalty`` per cut; the fewest on ties."""
    x = x - x.mean()
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    best, parts, last = np.zeros(len(x) + 1), np.zeros(len(x) + 1, int), np.zeros(len(x) + 1, int)
    best[0] = -penalty
    for end in range(1, len(x) + 1):
        start = np.arange(end)
        cost = best[:end] + penalty + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        tied = np.flatnonzero(cost <= cost.min() + 1e-9 * (1 + squares[-1]))
        last[end] = tied[np.argmin(parts[tied])]
        best[end], parts[end] = cost[last[end]], parts[last[end]] + 1
    starts, end = [], len(x)
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1]


def level_segments(levels: DataFrame, factor: float = 2.0) -> DataFrame:
    """Segments of equal level per station and pollutant: numbered from 1, with their days, level and shift.

    The penalty of a cut is ``factor`` times ln(days) times half the mean squared
    difference of neighbouring days, the noise that no shift explains.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("fecha", ignore_index=True)
        x = series["x"].to_numpy()
        noise = (np.diff(x) ** 2).mean() / 2 if len(x) > 1 else 0.0
        starts = cut_points(x, factor * np.log(len(x)) * noise)
        ends = [*starts[1:], len(x)]
        level = [float(x[a:b].mean()) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "station": series["station"][0], "pollutant": series["pollutant"][0], "segment": range(1, len(starts) + 1),
            "first_fecha": series["fecha"][starts].array, "last_fecha": series["fecha"][[e - 1 for e in ends]].array,
            "days": np.subtract(ends, starts), "level": level, "shift": [None, *np.diff(level)],
        })

    return levels.groupBy("station", "pollutant").applyInPandas(cut, SEGMENTS)
