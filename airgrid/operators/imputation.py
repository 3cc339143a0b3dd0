"""Missing pollutants estimated from traffic, time, weather and the other pollutants, never from NO2.

All values of a feature row are taken as jointly normal (after square roots,
which even out the skew of concentrations and counts).  Their means and
covariances are fitted by expectation-maximisation, which uses rows with missing
values as well.  It needs only counts, sums and cross products per day and set
of present values, so one aggregation serves every fit and no row leaves Spark.
An estimate is the conditional mean given what its row does have.

A day's estimates of a pollutant come from a fit that hasn't seen the day's own
values of it, so measured rows show how good the estimates of missing ones are.
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.sinks import materialize

POLLUTANT_PAIRS = (("avg_o3", "max_o3"), ("avg_pm25", "max_pm25"), ("avg_nox", "max_nox"))
VARIABLES = tuple(v for pair in POLLUTANT_PAIRS for v in pair)
ROUNDS = 30
PRIOR_ROWS = 20  # weight of the prior that values are independent, which steadies fits on few days
MOST_FITS = 20  # days are dealt to this many fits per pollutant


def _values() -> list[Column]:
    """What a row is described by: traffic, time and weather, then the pollutants."""
    root = lambda c: F.when(F.col(c).isNotNull(), F.sqrt(F.greatest(F.col(c).cast("double"), F.lit(0.0))))
    angle = F.col("hora") * (2 * math.pi / 24)
    known = [root("intensidad"), F.sin(angle), F.cos(angle), F.sin(2 * angle), F.cos(2 * angle), (F.col("dia_semana") > 5).cast("double")]
    return [*known, F.col("tmed").cast("double"), F.col("velmedia").cast("double"), root("prec"), *[root(v) for v in VARIABLES]]


SIZE = 9 + len(VARIABLES)


@dataclass
class Group:
    """Sums over the rows that have the same values present; those of missing values are 0."""

    present: np.ndarray
    rows: int
    sums: np.ndarray
    products: np.ndarray

    def without(self, columns: list[int]) -> Group:
        keep = np.ones(len(self.present), bool)
        keep[columns] = False
        return Group(self.present & keep, self.rows, self.sums * keep, self.products * np.outer(keep, keep))


def merge_groups(groups: list[Group]) -> list[Group]:
    """One group per set of present values."""
    merged: dict[bytes, Group] = {}
    for g in groups:
        key = g.present.tobytes()
        old = merged.get(key)
        merged[key] = g if old is None else Group(g.present, old.rows + g.rows, old.sums + g.sums, old.products + g.products)
    return list(merged.values())


def regression_on_present(mean: np.ndarray, cov: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and constants that complete a row: present values stay, missing ones get their conditional mean."""
    weights = np.diag(present.astype(float))
    if present.any() and not present.all():
        weights[np.ix_(~present, present)] = np.linalg.solve(cov[np.ix_(present, present)], cov[np.ix_(present, ~present)]).T
    return weights, np.where(present, 0.0, mean - weights @ np.where(present, mean, 0.0))


def starting_point(groups: list[Group]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of each value over the rows that have it."""
    counts = np.maximum(sum(g.rows * g.present for g in groups), 1)
    mean = sum(g.sums for g in groups) / counts
    return mean, np.maximum(sum(np.diag(g.products) for g in groups) / counts - mean**2, 1e-6)


def fit_normal(groups: list[Group], rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances by expectation-maximisation; each round fits the rows at least as well as the one before."""
    mean, spread = starting_point(groups)
    cov, total = np.diag(spread), sum(g.rows for g in groups)
    for _ in range(rounds):
        sums, products = np.zeros_like(mean), PRIOR_ROWS * np.diag(spread)
        for g in groups:
            weights, constants = regression_on_present(mean, cov, g.present)
            completed = weights @ g.sums
            sums += completed + g.rows * constants
            cross = np.outer(completed, constants)
            products += weights @ g.products @ weights.T + cross + cross.T + g.rows * np.outer(constants, constants)
            # What the present values leave open about the missing ones.
            products[np.ix_(~g.present, ~g.present)] += g.rows * (cov - weights @ cov)[np.ix_(~g.present, ~g.present)]
        mean = sums / total
        cov = (products - total * np.outer(mean, mean)) / (total + PRIOR_ROWS)
    return mean, cov


def daily_groups(rows: DataFrame) -> dict[datetime.date, list[Group]]:
    """Sums of the rows (fecha, present, values) per day and set of present values."""
    at = lambda i: F.coalesce(F.get("values", F.lit(i)), F.lit(0.0))
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    sums = F.array(*[F.sum(at(i)) for i in range(SIZE)], *[F.sum(at(i) * at(j)) for i, j in pairs])
    days: dict[datetime.date, list[Group]] = {}
    for r in rows.groupBy("fecha", "present").agg(F.count("*").alias("rows"), sums.alias("sums")).collect():
        products = np.zeros((SIZE, SIZE))
        for (i, j), value in zip(pairs, r["sums"][SIZE:]):
            products[i, j] = products[j, i] = value
        present = np.array([r["present"] >> i & 1 for i in range(SIZE)], bool)
        days.setdefault(r["fecha"], []).append(Group(present, r["rows"], np.array(r["sums"][:SIZE]), products))
    return days


def _formulas(days: dict[datetime.date, list[Group]]) -> list[tuple]:
    """Rows (fecha, present, variable, weights, constant) for every day, set of present values and variable."""
    dates, found = sorted(days), []
    for p, pair in enumerate(POLLUTANT_PAIRS):
        own = [SIZE - len(VARIABLES) + 2 * p, SIZE - len(VARIABLES) + 2 * p + 1]

        def fit(hidden: list[datetime.date]) -> tuple[np.ndarray, np.ndarray, list[Group]]:
            groups = merge_groups([g.without(own) if d in hidden else g for d in dates for g in days[d]])
            return *fit_normal(groups), groups

        for first in range(min(MOST_FITS, len(dates))):
            dealt = dates[first::MOST_FITS]
            shared = fit(dealt)
            for day in dealt:
                elsewhere = [any(g.present[v] for d in dates if d != day for g in days[d]) for v in own]
                seen = [any(g.present[v] for g in shared[2]) for v in own]
                # A pollutant measured on few days may need the others of this fit.
                mean, cov, _ = shared if seen == elsewhere else fit([day])
                for group in days[day]:
                    weights, constants = regression_on_present(mean, cov, group.without(own).present)
                    mask = sum(1 << i for i in range(SIZE) if group.present[i])
                    for v, name, known in zip(own, pair, elsewhere):
                        if known:
                            found.append((day, mask, name, [float(w) for w in weights[v]], float(constants[v])))
    return found


def estimate_pollutants(complete: DataFrame) -> DataFrame:
    """Six rows per complete feature row: ``fecha, hora, distrito, variable, measured, estimate``.

    ``estimate`` is made whether or not the value is measured.  It is NULL only
    for a variable that no other day has.  Days, not rows, pass through Spark's
    driver: their number is bounded by the calendar.
    """
    values = F.array(*_values()).alias("values")
    rows = complete.select("fecha", "hora", "distrito", *VARIABLES, values)
    bits = [F.when(F.get("values", F.lit(i)).isNotNull(), F.lit(1 << i)).otherwise(0) for i in range(SIZE)]
    rows = materialize(rows.withColumn("present", sum(bits[1:], bits[0])), "imputation_rows")
    schema = "fecha date, present int, variable string, weights array<double>, constant double"
    formulas = complete.sparkSession.createDataFrame(_formulas(daily_groups(rows)), schema)
    measured = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("measured")) for v in VARIABLES]))
    long = rows.select("fecha", "hora", "distrito", "present", "values", measured.alias("v")).select("*", "v.*")
    terms = [F.coalesce(F.get("values", F.lit(i)) * F.get("weights", F.lit(i)), F.lit(0.0)) for i in range(SIZE)]
    root = F.greatest(sum(terms, F.col("constant")), F.lit(0.0))
    return long.join(broadcast_if_small(formulas), ["fecha", "present", "variable"], "left").select(
        "fecha", "hora", "distrito", "variable", "measured", F.when(F.col("constant").isNotNull(), root * root).alias("estimate")
    )


def fill_from_estimates(complete: DataFrame) -> DataFrame:
    """``complete`` with each missing pollutant value taken from its estimate; measured ones stay."""
    keys = ["fecha", "hora", "distrito"]
    wide = estimate_pollutants(complete).groupBy(*keys).agg(
        *[F.max(F.when(F.col("variable") == v, F.col("estimate"))).alias(f"{v}_estimate") for v in VARIABLES]
    )
    filled = [F.coalesce(F.col(c).cast("double"), f"{c}_estimate").alias(c) if c in VARIABLES else F.col(c) for c in complete.columns]
    return complete.join(wide, keys, "left").select(*filled)
