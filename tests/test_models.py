"""Jobs without an exact SQL statement: checked against brute force, exact counts or held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.plans import air, modelling, stages, traffic, training


def test_multi_regression_matches_exact_least_squares(spark, medium_dir):
    got = {r.term: (r.coefficient, r.r2) for r in modelling.no2_multi_regression(spark, medium_dir).collect()}
    rows = training.training_rows(spark, medium_dir).select("max_no2", *modelling.MULTI_PREDICTORS).dropna().toPandas()
    x = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in modelling.MULTI_PREDICTORS])
    y = rows["max_no2"].astype(float).to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
    for term, b in zip(["intercept", *modelling.MULTI_PREDICTORS], beta):
        assert got[term][0] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term][1] == pytest.approx(r2, rel=1e-6)


def test_class_model_beats_majority_label(spark, medium_dir):
    pred = modelling.no2_class_model(spark, medium_dir).toPandas()
    assert len(pred) > 0 and pred["predicted"].between(0, 16).all()
    rows = training.training_rows(spark, medium_dir)
    train_labels = rows.where(F.col("fecha") <= "2013-01-07").groupBy("max_no2_cat").count().orderBy(F.desc("count"))
    majority = train_labels.first()["max_no2_cat"]
    baseline = (pred["label"] == majority).mean()
    accuracy = (pred["label"] == pred["predicted"]).mean()
    assert accuracy >= baseline


def _rank_ok(values: np.ndarray, reported: float, q: float, tolerance: float = 0.01) -> bool:
    n = len(values)
    exact = int(np.ceil(q * n))
    below = np.searchsorted(values, reported, side="left")
    upto = np.searchsorted(values, reported, side="right")
    return below - tolerance * n <= exact <= upto + tolerance * n


def test_no2_percentiles_rank_error(spark, medium_dir):
    got = air.approx_no2_percentiles(spark, medium_dir).toPandas()
    hours = stages.station_hours(spark, medium_dir).where("distrito is not null and no2 is not null").toPandas()
    for row in got.itertuples():
        values = np.sort(hours.loc[hours.distrito == row.distrito, "no2"].to_numpy())
        assert row.n == len(values)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p95, 0.95)


def test_median_intensity_rank_error(spark, small_dir):
    got = traffic.approx_intensity_median_by_hour(spark, small_dir).toPandas()
    hours = stages.sensor_hours(spark, small_dir).where("intensidad is not null and not isnan(intensidad)").toPandas()
    for row in got.itertuples():
        values = np.sort(hours.loc[hours.hora == row.hora, "intensidad"].to_numpy())
        assert row.n == len(values) and _rank_ok(values, row.median_intensidad, 0.5)


def test_distinct_sensors_close_to_exact(spark, medium_dir):
    got = traffic.approx_distinct_sensors(spark, medium_dir)
    exact = stages.located_hours(spark, medium_dir).groupBy("distrito", "fecha").agg(F.count_distinct("identif").alias("exact"))
    for r in got.join(exact, ["distrito", "fecha"]).collect():
        if r.exact < 100:
            assert r.sensors == r.exact
        else:
            assert abs(r.sensors - r.exact) <= 0.05 * r.exact


def test_profile_clusters_cover_every_district(spark, small_dir):
    got = modelling.district_profile_clusters(spark, small_dir).collect()
    districts = {r.distrito for r in stages.feature_rows(spark, small_dir).where("max_no2 is not null").select("distrito").distinct().collect()}
    assert {r.distrito for r in got} == districts
    assert all(r.cluster is not None for r in got)


def test_calibrated_imputation_matches_pandas(spark, medium_dir):
    from airgrid.plans import training as training_plans

    complete = stages.feature_rows(spark, medium_dir).dropna(
        subset=["avg_no2", "max_no2", "tmed", "prec", "tmax", "tmin", "velmedia"]
    ).toPandas()
    lines = {}
    for y, x in (("avg_no2", "avg_o3"), ("avg_no2", "avg_pm25"), ("avg_no2", "avg_nox"),
                 ("max_no2", "max_o3"), ("max_no2", "max_pm25"), ("max_no2", "max_nox")):
        pair = complete[[y, x]].dropna()
        xs = np.trunc(pair[x].astype(float))
        slope, intercept = np.polyfit(xs, pair[y].astype(float), 1)
        lines[x] = (y, intercept, slope)
    limits = {"avg_pm25": 100, "max_pm25": 125}
    rows = complete.copy()
    for target, (source, b, m) in lines.items():
        estimate = (rows[source] - b) / m
        if target in limits:
            estimate = estimate.where(rows[source] <= limits[target], 0.0)
        rows[target] = np.trunc(rows[target].astype(float).fillna(estimate))
    cols = ["max_o3", "avg_o3", "max_pm25", "avg_pm25", "max_nox", "avg_nox"]
    rows = rows[(rows[cols] >= 0).all(axis=1) & (rows["max_pm25"] <= 110)]
    want = sorted(zip(rows["distrito"], rows["hora"], rows["dia_semana"], *[rows[c].astype(int) for c in cols]))
    got_df = training_plans.calibrated_imputation(spark, medium_dir).toPandas()
    got = sorted(zip(got_df["distrito"], got_df["hora"].str[:2].astype(int), got_df["dia_semana"], *[got_df[c] for c in cols]))
    assert got == want


def test_profile_clusters_profiles_match_pandas(spark, small_dir):
    got = modelling.district_profile_clusters(spark, small_dir, k=2).toPandas().set_index("distrito")
    feats = stages.feature_rows(spark, small_dir).where("max_no2 is not null").toPandas()
    for distrito, group in feats.groupby("distrito"):
        mean = group["max_no2"].mean()
        for h, hour_rows in group.groupby("hora"):
            assert got.loc[distrito, f"h{h:02d}"] == pytest.approx(hour_rows["max_no2"].mean() / mean)
    assert got["cluster"].nunique() <= 2


def test_air_layout_counts_match_readings(spark, small_dir):
    layout = {(r.pollutant, r.hora): r.rows for r in air.air_long_partitioned_layout(spark, small_dir).collect()}
    readings = stages.air_readings(spark, small_dir).groupBy("pollutant", "hora").count().collect()
    assert layout == {(r.pollutant, r.hora): r["count"] for r in readings}
