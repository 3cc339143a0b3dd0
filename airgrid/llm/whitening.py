"""Whitening of embeddings by a distributed QR factorisation.

The principal directions come from the triangular factor of the centred vectors,
found by shifted Cholesky QR: a pass over the vectors sums their Gram matrix, its
Cholesky factor makes them more nearly orthogonal in the next pass, and the
product of the factors is the R of the whole table.  Only matrices of the
vectors' dimension reach Spark's driver, whatever the number of rows, and the
repeated passes keep directions of little variance exact where a single Gram
matrix would lose them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.texts import read_table
from airgrid.sources.sinks import materialize

SCALE, OFFSET = 64, 1_000_000
_LARGEST = 10**9  # entries whose 64-fold lies further from zero count as this
MAX_PASSES = 8


def whole_number_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (key, x) with each entry c as the whole number floor(64 c) + 1,000,000.

    Rows whose vector is null, empty or holds null, NaN or infinite entries are
    left out, and so are those of another length than most vectors have.
    """
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    whole = lambda c: F.floor(F.greatest(F.least(SCALE * c.cast("double"), F.lit(float(_LARGEST))), F.lit(-float(_LARGEST)))) + OFFSET
    rows = table.filter(F.col(vector).isNotNull()).filter(usable).select(F.col(key).alias("key"), F.transform(vector, whole).alias("x"))
    rows = materialize(rows, "whole-vectors")
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows if usual is None else rows.filter(F.size("x") == usual["length"])


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _sum_over_tasks(vectors: DataFrame, partial, kind: str) -> np.ndarray:
    """Sum the arrays that ``partial`` makes of each batch's matrix, entry by entry over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch.column("x")):
                found = partial(_matrix(batch)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])

    sums = vectors.select("x").mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums"))
    found = sums.groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    return np.array([r["sum"] for r in found])


def _solve(factors: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by substitution column by column."""
    for factor in factors:
        solved = np.empty_like(rows)
        for j in range(len(factor)):
            solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
        rows = solved
    return rows


@dataclass
class Whitening:
    """``directions``: a unit vector per component; ``variances`` along them, falling; ``explained``: their shares."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean; whole parts are subtracted first, so large offsets cost no digits."""
        return (x - self.sums // self.count) - (self.sums % self.count) / self.count

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances)[:, None]).T

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum over the dimensions of (count * x - sums)^2, and whether it fits in 64 bits.

        Whole numbers wrap around, which leaves every result that fits exact.
        """
        size = ((self.centred(x) * self.count) ** 2).sum(axis=1)
        return ((self.count * x - self.sums) ** 2).sum(axis=1), size < 2.0**63


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Whitening of the rows (x), each counted once however often it occurs; None without rows.

    Directions without variance have no component: copies of one vector have none at all.
    """
    vectors = materialize(vectors.select("x").distinct(), "distinct-vectors")
    count = vectors.count()
    if not count:
        return None
    sums = _sum_over_tasks(vectors, lambda x: x.sum(axis=0), "long").astype(np.int64)
    size = len(sums)
    model = Whitening(count, sums, np.empty((0, size)), np.empty(0), np.empty(0))
    factors: list[np.ndarray] = []
    for _ in range(MAX_PASSES):

        def gram(x: np.ndarray) -> np.ndarray:
            rows = _solve(factors, model.centred(x))
            return rows.T @ rows

        found = _sum_over_tasks(vectors, gram, "double").reshape(size, size)
        if not found.trace():
            return model
        # The shift keeps the factor defined where the vectors lack a direction or nearly do; orthogonal rows need none.
        near = np.abs(found - np.eye(size)).max() < 0.5
        shift = 0.0 if near else 100 * size * np.finfo(float).eps * found.trace()
        factors.append(np.linalg.cholesky(found + shift * np.eye(size)).T)
        # Orthogonal rows have the Gram matrix of a projection.
        if len(factors) > 1 and np.abs(found @ found - found).max() < 1e-8:
            break
    composed = factors[0]
    for factor in factors[1:]:
        composed = factor @ composed
    _, lengths, directions = np.linalg.svd(composed)
    kept = lengths > lengths[0] * 1e-10
    model.directions, model.variances = directions[kept], lengths[kept] ** 2 / count
    model.explained = model.variances / (lengths**2).sum() * count
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the distinct vectors, whitened, is from the identity, at its worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0

    def gram(x: np.ndarray) -> np.ndarray:
        rows = model.whitened(x)
        return rows.T @ rows

    found = _sum_over_tasks(vectors.select("x").distinct(), gram, "double").reshape(size, size)
    return float(np.abs(found / model.count - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """Rows (key, deviation, whitened) with the first ``components`` whitened values, fewer if there are fewer.

    ``deviation`` is null where it exceeds 64 bits.
    """
    first = Whitening(model.count, model.sums, model.directions[:components], model.variances[:components], model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch.column("x")):
                continue
            x = _matrix(batch)
            deviation, fits = first.deviations(x)
            values = first.whitened(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(deviation, mask=~fits), lists], names=["key", "deviation", "whitened"])

    return vectors.mapInArrow(run, f"key {vectors.schema['key'].dataType.simpleString()}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """The first principal components of every embedding, each scaled to unit variance."""
    vectors = whole_number_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        model = Whitening(1, np.zeros(1, np.int64), np.empty((0, 1)), np.empty(0), np.empty(0))
    error = identity_error(vectors, model)
    shares = F.array(*[F.lit(float(e)) for e in model.explained[:components]]).cast("array<double>")
    return whiten(vectors, model, components).select("key", "deviation", F.posexplode("whitened").alias("i", "value")).select(
        F.col("key").alias("vec_id"), (F.col("i") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"),
    )
