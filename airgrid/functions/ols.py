"""Least-squares lines from sufficient statistics.

A fit of ``y = slope * x + intercept`` needs only six aggregates over the rows
where both values are present: the count, both means and the centred sums of
squares and cross products.  Spark computes them with ``regr_*`` aggregates,
which merge partial results across partitions, so any number of fits takes one
pass over the data and nothing but the six numbers reaches the driver.

Conventions: when x is constant or fewer than two rows remain, every statistic
is NULL; when only y is constant, the slope is 0, the intercept the mean of y,
``r2`` and ``abs_r`` are 1 and the signed ``r`` is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAT_NAMES = ("n", "sxx", "syy", "sxy", "mx", "my")
FIT_COLUMNS = ("n", "slope", "intercept", "r2", "abs_r", "r")


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def fit_stats(y: str | Column, x: str | Column) -> Column:
    """One aggregate: a struct of the sufficient statistics of ``y`` on ``x``."""
    yy, xx = _d(y), _d(x)
    return F.struct(
        F.regr_count(yy, xx).cast("bigint").alias("n"),
        F.regr_sxx(yy, xx).alias("sxx"),
        F.regr_syy(yy, xx).alias("syy"),
        F.regr_sxy(yy, xx).alias("sxy"),
        F.regr_avgx(yy, xx).alias("mx"),
        F.regr_avgy(yy, xx).alias("my"),
    )


def fit_columns(stats: str | Column) -> list[Column]:
    """Columns ``n, slope, intercept, r2, abs_r, r`` from a ``fit_stats`` struct."""
    s = F.col(stats) if isinstance(stats, str) else stats
    n, sxx, syy, sxy, mx, my = (s[name] for name in STAT_NAMES)
    defined = (n >= 2) & (sxx > 0)
    slope = F.when(defined, sxy / sxx)
    intercept = F.when(defined, my - slope * mx)
    r2 = F.when(defined, F.when(syy == 0, F.lit(1.0)).otherwise(sxy * sxy / (sxx * syy)))
    r = F.when(defined & (syy > 0), sxy / F.sqrt(sxx * syy))
    return [
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
        F.sqrt(r2).alias("abs_r"),
        r.alias("r"),
    ]


def correlation(stats: str | Column) -> Column:
    """Signed Pearson correlation; NULL when fewer than two rows or either side is constant."""
    s = F.col(stats) if isinstance(stats, str) else stats
    return F.when((s["n"] >= 2) & (s["sxx"] > 0) & (s["syy"] > 0), s["sxy"] / F.sqrt(s["sxx"] * s["syy"]))
