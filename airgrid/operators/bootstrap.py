"""Confidence intervals of many least-squares fits from one pass over the rows.

Hours of a day resemble each other, so whole blocks of rows (a district's day,
say) are drawn again, not single rows: in each draw a block has a Poisson number
of copies, as if blocks were drawn with replacement.  That number comes from a
hash of the block and the draw, so no random state is kept and the same rows give
the same intervals wherever they lie.  Rows are first reduced to sums per block;
a draw is then a weighted sum of these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.operators.regression import fit_pairs
from airgrid.sources.sinks import materialize

DRAWS = 1000
BLOCKS_AT_ONCE = 1024
SUMS = ("n", "x", "y", "xx", "yy", "xy")
# Chances that a Poisson number of mean 1 is at most 0, 1, 2 and so on.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def copies(blocks: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw (row) holds each block (column), from the blocks' 64-bit hashes."""
    with np.errstate(over="ignore"):
        z = blocks.astype(np.uint64) + np.arange(1, draws + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_AT_MOST, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, side="right")


def _block_sums(rows: DataFrame, pairs: tuple[tuple[str, str], ...], block: list[str], seed: int) -> DataFrame:
    """Per block, the six sums of every pair; values are taken from their overall mean, which keeps the sums exact."""
    names = sorted({c for pair in pairs for c in pair})
    means = rows.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in names]).first()
    sums = []
    for y, x in pairs:
        a, b = (F.col(c).cast("double") - F.lit(means[c] or 0.0) for c in (x, y))
        both = a.isNotNull() & b.isNotNull()
        sums += [F.coalesce(F.sum(F.when(both, v)), F.lit(0.0)) for v in (F.lit(1.0), a, b, a * a, b * b, a * b)]
    return rows.groupBy(*block).agg(F.array(*sums).alias("sums")).select(F.xxhash64(*block, F.lit(seed)).alias("block"), "sums")


def fit_intervals(
    rows: DataFrame, pairs: tuple[tuple[str, str], ...], block: list[str], draws: int = DRAWS, seed: int = 1, share: float = 0.95
) -> DataFrame:
    """One row per (y, x) pair: ``y, x, n, slope, slope_low, slope_high, r, r_low, r_high``.

    The bounds enclose the middle ``share`` of the draws' slopes and
    correlations.  Draws that leave a statistic undefined are left out; where it
    is NULL over the rows themselves, so are its bounds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws, len(pairs) * len(SUMS)))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCKS_AT_ONCE):
                part = batch.slice(start, BLOCKS_AT_ONCE)
                sums = part.column("sums").flatten().to_numpy().reshape(part.num_rows, -1)
                total += copies(part.column("block").to_numpy().view(np.uint64), draws) @ sums
        lists = pa.ListArray.from_arrays(pa.array(np.arange(draws + 1, dtype=np.int32) * total.shape[1]), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws, dtype=np.int32)), lists], names=["draw", "sums"])

    rows = materialize(rows.select(*block, *sorted({c for pair in pairs for c in pair} - {*block})), "bootstrap_rows")
    cells = _block_sums(rows, pairs, block, seed).mapInArrow(run, "draw int, sums array<double>").select("draw", F.posexplode("sums"))
    kind, size = F.col("pos") % len(SUMS), len(SUMS)
    drawn = cells.groupBy("draw", F.floor(F.col("pos") / size).cast("int").alias("pair")).agg(
        *[F.sum(F.when(kind == i, F.col("col"))).alias(name) for i, name in enumerate(SUMS)]
    )
    spread = {s: F.col(s * 2) - F.col(s) * F.col(s) / F.col("n") for s in ("x", "y")}
    # Rounding leaves a little spread where all drawn values are equal.
    varies = {s: (F.col("n") > 1) & (spread[s] > 1e-10 * F.col(s * 2)) for s in ("x", "y")}
    shared = F.col("xy") - F.col("x") * F.col("y") / F.col("n")
    fits = drawn.where("n > 0").select(
        "pair", F.when(varies["x"], shared / spread["x"]).alias("slope"),
        F.when(varies["x"] & varies["y"], shared / F.sqrt(spread["x"] * spread["y"])).alias("r"),
    )
    ends = F.array(F.lit((1 - share) / 2), F.lit((1 + share) / 2))
    bounds = fits.groupBy("pair").agg(*[F.percentile(c, ends).alias(f"{c}_bounds") for c in ("slope", "r")])
    names = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in pairs])
    bounds = bounds.select(F.get(names, F.col("pair")).alias("names"), "slope_bounds", "r_bounds").select("names.*", "slope_bounds", "r_bounds")

    def bound(c: str, i: int, end: str):
        # Sums over tasks differ in their last digits with the order of the tasks.
        return F.when(F.col(c).isNotNull(), F.round(F.get(f"{c}_bounds", F.lit(i)), 9)).alias(f"{c}_{end}")

    return fit_pairs(rows, pairs).join(bounds, ["y", "x"], "left").select(
        "y", "x", "n", "slope", bound("slope", 0, "low"), bound("slope", 1, "high"), "r", bound("r", 0, "low"), bound("r", 1, "high")
    )
