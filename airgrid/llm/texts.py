"""Shared helpers: Arrow-batched text functions, held-out splits and vectorised hashing of words."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of a lookup that may be copied to every executor.
BROADCAST_BYTES = 64 << 20
# The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def split_class(doc_id: Column, parts: int) -> Column:
    """The remainder, 0 to ``parts`` - 1, that assigns a document to a split; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(-1))


def broadcast_within(lookup: DataFrame, width: Column | int = 16, most: int = BROADCAST_BYTES) -> DataFrame:
    """``lookup`` with a broadcast hint when its rows of ``width`` bytes hold at most ``most`` in all, else unchanged."""
    total = lookup.agg(F.sum(F.lit(width))).first()[0] or 0
    return F.broadcast(lookup) if total <= most else lookup


def map_texts(
    docs: DataFrame, keep: list[str], text: str, function: Callable[[], Callable[[list], dict]], schema: str
) -> DataFrame:
    """Compute columns from whole texts, one result per row, in Arrow batches.

    ``function`` is called once per task and returns the batch function, which
    gets a list of UTF-8 bytes (None for null) and returns one list or array per
    column of ``schema``.  The columns in ``keep`` are passed through; other
    columns of ``docs``, whatever their names, are not read.
    """
    rows = docs.select(*keep, F.col(text).cast("binary").alias("__text"))
    added = StructType.fromDDL(schema)
    out = StructType([*rows.select(*keep).schema.fields, *added.fields])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = function()
        for batch in batches:
            made = compute(batch.column("__text").to_pylist())
            columns = [batch.column(c) for c in keep] + [pa.array(made[f.name], f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return rows.mapInArrow(run, out)


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; 0 for white space, and A-Z as a-z."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[list(WHITE_SPACE)] = 0
    values[65:91] = values[97:123]
    return values


class _Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(1 << 17, 1 << (n - 1).bit_length())
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per white-space separated word, in order; A-Z count as a-z."""
    raw = np.frombuffer(text, np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    values = _byte_values()[raw]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _POWERS.upto(len(raw))
    return mix(np.add.reduceat(values * up[: len(raw)], starts) * down[starts])
