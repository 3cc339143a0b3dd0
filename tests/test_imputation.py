"""Estimates of missing pollutants: the fit against row-by-row numpy, what they may depend on, and their accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airgrid.operators import features, imputation
from airgrid.plans import stages, training
from airgrid.sources.sinks import materialize

KEYS = ["fecha", "hora", "distrito", "variable"]


def made_groups(rows: np.ndarray) -> list[imputation.Group]:
    groups = []
    for row in rows:
        present = ~np.isnan(row)
        values = np.where(present, row, 0)
        groups.append(imputation.Group(present, 1, values, np.outer(values, values)))
    return groups


def score(rows: np.ndarray, mean: np.ndarray, cov: np.ndarray, spread: np.ndarray) -> float:
    """Log likelihood of the present values, with the prior, up to a constant."""
    prior = imputation.PRIOR_ROWS
    total = -0.5 * prior * (np.linalg.slogdet(cov)[1] + (spread * np.diag(np.linalg.inv(cov))).sum())
    for row in rows:
        p = ~np.isnan(row)
        gap, own = row[p] - mean[p], cov[np.ix_(p, p)]
        total -= 0.5 * (np.linalg.slogdet(own)[1] + gap @ np.linalg.solve(own, gap))
    return total


def test_grouped_fit_equals_rows_and_never_gets_worse():
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(200, 4)) @ draw.normal(size=(4, 4)) + [5, 0, -3, 1]
    rows[draw.random(rows.shape) < 0.3] = np.nan
    rows = rows[~np.isnan(rows).all(axis=1)]
    single = made_groups(rows)
    merged = imputation.merge_groups(single)
    assert len(merged) <= 15 < len(single)
    _, spread = imputation.starting_point(single)
    scores = []
    for rounds in range(1, 12):
        mean, cov = imputation.fit_normal(merged, rounds)
        for a, b in zip((mean, cov), imputation.fit_normal(single, rounds)):
            np.testing.assert_allclose(a, b, atol=1e-9)
        scores.append(score(rows, mean, cov, spread))
    assert all(b >= a - 1e-9 for a, b in zip(scores, scores[1:]))


@pytest.fixture(scope="module")
def complete(spark, medium_dir):
    return materialize(features.complete_cases(stages.feature_rows(spark, medium_dir)), "complete_cases")


@pytest.fixture(scope="module")
def estimates(complete) -> pd.DataFrame:
    return imputation.estimate_pollutants(complete).toPandas().sort_values(KEYS, ignore_index=True)


def test_estimates_beat_the_median_of_other_days(complete, estimates):
    assert len(estimates) == 6 * complete.count()
    assert estimates.estimate.notna().all() and (estimates.estimate >= 0).all()
    for _, rows in estimates.dropna(subset="measured").groupby("variable"):
        usual = rows.fecha.map({d: rows.measured[rows.fecha != d].median() for d in rows.fecha.unique()})
        assert len(rows) >= 200 and (rows.estimate - rows.measured).abs().mean() < (usual - rows.measured).abs().mean()


def test_estimates_ignore_no2_and_the_pollutants_own_day(complete, estimates):
    day = F.col("fecha") == dt.date(2013, 1, 4)
    changed = complete.withColumns(
        {c: F.when(day, 900.0).otherwise(F.col(c)) for c in ("avg_o3", "max_o3")} | {"max_no2": F.lit(1.0), "avg_no2": F.lit(2)}
    )
    after = imputation.estimate_pollutants(changed).toPandas().sort_values(KEYS, ignore_index=True)
    own = (estimates.fecha == dt.date(2013, 1, 4)) & estimates.variable.str.endswith("o3")
    np.testing.assert_allclose(after.estimate[own], estimates.estimate[own], rtol=1e-9)
    assert own.any() and not np.allclose(after.estimate[~own], estimates.estimate[~own])


def test_variables_of_one_day_and_empty_tables(spark, complete):
    first = complete.agg(F.min("fecha")).first()[0]
    only = complete.withColumns({c: F.when(F.col("fecha") == first, F.col(c)) for c in ("avg_o3", "max_o3")})
    got = imputation.estimate_pollutants(only).where("variable = 'avg_o3'").groupBy((F.col("fecha") == first).alias("own")).agg(F.count("estimate").alias("n"), F.count("*").alias("rows"))
    found = {r.own: (r.n, r.rows) for r in got.collect()}
    assert found[True][0] == 0 and found[False][0] == found[False][1]
    assert imputation.estimate_pollutants(complete.limit(0)).count() == 0


def test_export_keeps_measured_values_and_fills_the_others(spark, small_dir):
    complete = features.complete_cases(stages.feature_rows(spark, small_dir))
    filled = imputation.fill_from_estimates(complete)
    assert filled.columns == complete.columns and filled.count() == complete.count()
    assert filled.join(complete.where("max_o3 IS NOT NULL"), ["fecha", "hora", "distrito", "max_o3"]).count() == complete.where("max_o3 IS NOT NULL").count()
    exported = training.build_training_export(spark, small_dir, impute_from="others")
    assert exported.count() > 0 and exported.where("max_nox IS NULL OR avg_o3 IS NULL").count() == 0
