"""Intervals of fits against a plain bootstrap, and their independence of the table's split."""

from __future__ import annotations

import numpy as np
import pytest

from airgrid.operators.bootstrap import copies, fit_intervals

PAIRS = (("b", "a"), ("b", "c"), ("c", "a"))


@pytest.fixture(scope="module")
def rows(spark):
    """Forty blocks of rows that share a level; c never varies in a, and some values are missing."""
    draw = np.random.default_rng(6)
    data = []
    for block in range(40):
        level = draw.normal()
        for _ in range(int(draw.integers(2, 12))):
            a = 1000 + level + draw.normal() / 3
            data.append((block % 5, block // 5, float(a), None if draw.random() < 0.1 else float(2 * a + draw.normal() * 2), 7.0))
    return spark.createDataFrame(data, "g int, day int, a double, b double, c double")


def test_intervals_match_a_plain_bootstrap(rows):
    got = {(r.y, r.x): r for r in fit_intervals(rows, PAIRS, ["g", "day"]).collect()}
    data = rows.where("b IS NOT NULL").toPandas()
    blocks = [part[["a", "b"]].to_numpy() for _, part in data.groupby(["g", "day"])]
    draw, found = np.random.default_rng(1), []
    for _ in range(4000):
        x, y = np.concatenate([np.repeat(b, k, axis=0) for b, k in zip(blocks, draw.poisson(1, len(blocks)))]).T
        found.append((np.polyfit(x - 1000, y, 1)[0], np.corrcoef(x, y)[0, 1]))
    r = got["b", "a"]
    for (low, high), ours in zip(np.quantile(found, [0.025, 0.975], axis=0).T, ((r.slope_low, r.slope_high), (r.r_low, r.r_high))):
        assert np.abs(np.subtract(ours, (low, high))).max() < 0.15 * (high - low)
    assert r.slope_low < r.slope < r.slope_high and r.r_low < r.r < r.r_high
    constant_x, constant_y = got["b", "c"], got["c", "a"]
    assert tuple(constant_x)[3:] == (None,) * 6 and tuple(constant_y)[3:] == (0.0, 0.0, 0.0, None, None, None)


def test_intervals_depend_on_seed_and_rows_alone(rows):
    first = sorted(map(tuple, fit_intervals(rows, PAIRS, ["g", "day"], draws=100).select("y", "x", "slope_low", "r_high").collect()))
    again = fit_intervals(rows.orderBy("b").repartition(7), PAIRS, ["g", "day"], draws=100)
    assert sorted(map(tuple, again.select("y", "x", "slope_low", "r_high").collect())) == first
    other = fit_intervals(rows, PAIRS, ["g", "day"], draws=100, seed=2)
    assert sorted(map(tuple, other.select("y", "x", "slope_low", "r_high").collect())) != first
    assert [r.slope_low for r in fit_intervals(rows.limit(0), PAIRS, ["g", "day"]).collect()] == [None] * 3


def test_copies_are_poisson():
    found = copies(np.arange(3000, dtype=np.uint64) ** np.uint64(3), 200)
    shares = np.bincount(found.ravel(), minlength=5)[:5] / found.size
    np.testing.assert_allclose(shares, np.exp(-1) / np.array([1, 1, 2, 6, 24]), atol=0.003)
    assert abs(np.corrcoef(found[0], found[1])[0, 1]) < 0.06 and abs(np.corrcoef(found[:, 0], found[:, 1])[0, 1]) < 0.25
