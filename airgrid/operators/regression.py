"""Least-squares fits as Spark aggregates.

Any number of single-predictor fits is one aggregation: each fit contributes a
struct of sufficient statistics (``airgrid.functions.ols``) and the result is
unpivoted to one row per fit.  Fits per group (per district) are the same
aggregation under a ``groupBy``.  The multiple regression accumulates the
centred cross-product matrix, whose size depends only on the number of
predictors, and solves the small normal equations on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.ols import FIT_COLUMNS, correlation, fit_columns, fit_stats

# Calibration lines of NO2 on the other pollutants: (y, x).
CALIBRATION_PAIRS = (
    ("avg_no2", "avg_o3"),
    ("avg_no2", "avg_pm25"),
    ("avg_no2", "avg_nox"),
    ("max_no2", "max_o3"),
    ("max_no2", "max_pm25"),
    ("max_no2", "max_nox"),
)

# Screened single-predictor regressions: (y, x).
SCREEN_PAIRS = (
    ("intensidad", "max_no2"),
    ("tmed", "max_no2"),
    ("intensidad", "avg_no2"),
    ("tmed", "avg_no2"),
    ("max_no2", "prec"),
    ("max_no2", "velmedia"),
    ("max_no2", "dia_semana"),
    ("max_no2", "max_o3"),
    ("max_no2", "max_pm25"),
    ("max_no2", "max_nox"),
    ("avg_no2", "prec"),
    ("avg_no2", "velmedia"),
    ("avg_no2", "dia_semana"),
    ("avg_no2", "avg_o3"),
    ("avg_no2", "avg_pm25"),
    ("avg_no2", "avg_nox"),
)

POLLUTANT_PAIRS = tuple((a, b) for i, a in enumerate(sorted(("no2", "pm25", "nox", "o3"))) for b in sorted(("no2", "pm25", "nox", "o3"))[i + 1 :])


def fit_pairs(rows: DataFrame, pairs: tuple[tuple[str, str], ...], truncate_x: bool = False) -> DataFrame:
    """One row per ``(y, x)`` pair: ``y, x, n, slope, intercept, r2, abs_r, r``, in one pass over ``rows``.

    With ``truncate_x`` each x is truncated toward zero to an integer first.
    """
    stats = []
    for y, x in pairs:
        xc = F.col(x).cast("double").try_cast("int") if truncate_x else F.col(x)
        stats.append(F.struct(F.lit(y).alias("y"), F.lit(x).alias("x"), fit_stats(F.col(y), xc).alias("s")))
    fits = rows.agg(F.array(*stats).alias("fits")).select(F.inline("fits"))
    return fits.select("y", "x", *fit_columns("s"))


def fit_by_group(rows: DataFrame, group: str, y: str, x: str) -> DataFrame:
    """One fit of ``y`` on ``x`` per value of ``group`` with at least one row."""
    return rows.groupBy(group).agg(fit_stats(y, x).alias("s")).select(group, *fit_columns("s"))


def fit_one(rows: DataFrame, y: str, x: str) -> DataFrame:
    """A single fit as a one-row DataFrame."""
    return fit_pairs(rows, ((y, x),))


def fitted_values(rows: DataFrame, fit: DataFrame, y: str, x: str, keys: list[str]) -> DataFrame:
    """Fitted value and residual beside each observation with both values.

    ``fit`` is a one-row fit; its slope and intercept are read as two numbers
    and applied as literals, so the observations are never joined or shuffled.
    """
    line = fit.select("slope", "intercept").first()
    slope, intercept = (line["slope"], line["intercept"]) if line is not None else (None, None)
    obs = rows.where(F.col(y).isNotNull() & F.col(x).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("x_value"), F.col(y).cast("double").alias("y_value")
    )
    if slope is None:
        fitted = F.lit(None).cast("double")
    else:
        fitted = F.lit(float(slope)) * F.col("x_value") + F.lit(float(intercept))
    return obs.select(*keys, "x_value", "y_value", fitted.alias("fitted"), (F.col("y_value") - fitted).alias("residual"))


def pairwise_correlation(rows: DataFrame, group: str, pairs=POLLUTANT_PAIRS) -> DataFrame:
    """Signed correlation of each pair of columns per group: ``group, a, b, n, r``."""
    stats = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), fit_stats(b, a).alias("s")) for a, b in pairs]
    return (
        rows.groupBy(group)
        .agg(F.array(*stats).alias("pairs"))
        .select(group, F.inline("pairs"))
        .select(group, "a", "b", F.coalesce(F.col("s.n"), F.lit(0)).cast("bigint").alias("n"), correlation("s").alias("r"))
    )


def multiple_regression(rows: DataFrame, y: str, predictors: list[str]) -> DataFrame:
    """Least-squares fit of ``y`` on several predictors: ``term, coefficient, r2``.

    Two passes: the means, then the centred cross products of the predictors
    and ``y``.  The normal equations are ``k x k`` for ``k`` predictors, so
    only that small matrix reaches the driver; ``lstsq`` gives the minimum-norm
    solution if predictors are collinear.
    """
    cols = [*predictors, y]
    data = rows.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    means_row = data.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = means_row["n"]
    if not n:
        return rows.sparkSession.createDataFrame([], "term string, coefficient double, r2 double")
    means = {c: means_row[c] for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    products = [
        F.sum(centred[a] * centred[b]).alias(f"{a}__{b}") for i, a in enumerate(cols) for b in cols[i:]
    ]
    sums = data.agg(*products).first()
    k = len(predictors)
    sxx = np.zeros((k, k))
    sxy = np.zeros(k)
    for i, a in enumerate(predictors):
        for j, b in enumerate(predictors):
            key = f"{a}__{b}" if i <= j else f"{b}__{a}"
            sxx[i, j] = sums[key]
        sxy[i] = sums[f"{a}__{y}"]
    syy = sums[f"{y}__{y}"]
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = means[y] - float(np.dot(beta, [means[p] for p in predictors]))
    r2 = float(np.dot(beta, sxy) / syy) if syy > 0 else None
    terms = [("intercept", float(intercept), r2)] + [(p, float(b), r2) for p, b in zip(predictors, beta)]
    return rows.sparkSession.createDataFrame(terms, "term string, coefficient double, r2 double")


__all__ = [
    "CALIBRATION_PAIRS",
    "SCREEN_PAIRS",
    "FIT_COLUMNS",
    "fit_pairs",
    "fit_by_group",
    "fit_one",
    "fitted_values",
    "pairwise_correlation",
    "multiple_regression",
]
