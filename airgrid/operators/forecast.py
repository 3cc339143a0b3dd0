"""Next-day forecast of each district's peak NO2."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Shares of the last day's peak in the forecast that are tried; the rest is the district's usual peak.
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def daily_peaks(features: DataFrame) -> DataFrame:
    """Greatest NO2 of each district day that has a value: ``distrito, fecha, actual``."""
    return features.where(F.col("max_no2").isNotNull()).groupBy("distrito", "fecha").agg(F.max("max_no2").alias("actual"))


def next_day_peaks(peaks: DataFrame, after: str, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Forecast the peak of every district day after ``after`` whose previous day has a peak too.

    The forecast lies between the last day's peak and the median of all earlier
    peaks of the district (the lower one of two).  How near to which is learned anew for every day: the
    weight with the least absolute error over all districts and earlier days is
    used, so nothing of the forecast day or later takes part.  Medians and
    absolute errors keep single faulty readings from steering the forecast.
    Output: ``distrito, fecha, actual, previous, predicted``.
    """
    series = Window.partitionBy("distrito").orderBy("fecha")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    days = peaks.select(
        "distrito", "fecha", "actual", F.lag("actual").over(series).alias("previous"),
        F.lag("fecha").over(series).alias("previous_day"), F.percentile_approx("actual", 0.5).over(earlier).alias("usual"),
    ).where(F.col("previous_day") == F.date_sub("fecha", 1))
    tried = days.withColumn("weight", F.explode(F.array(*[F.lit(w) for w in weights]))).withColumn(
        "predicted", F.col("weight") * F.col("previous") + (1 - F.col("weight")) * F.col("usual")
    )
    errors = tried.groupBy("fecha", "weight").agg(F.sum(F.abs(F.col("actual") - F.col("predicted"))).alias("error"))
    before = Window.partitionBy("weight").orderBy("fecha").rowsBetween(Window.unboundedPreceding, -1)
    best = errors.select("fecha", "weight", F.coalesce(F.sum("error").over(before), F.lit(0.0)).alias("error")).groupBy(
        "fecha"
    ).agg(F.min(F.struct("error", "weight"))["weight"].alias("weight"))
    return (
        tried.where(F.col("fecha") > F.lit(after).cast("date"))
        .join(best, ["fecha", "weight"])
        .select("distrito", "fecha", "actual", "previous", "predicted")
    )
