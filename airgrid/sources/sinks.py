"""Writers for stage outputs, partitioned stores, JSON-lines stores and the CSV export.

Every writer is a distributed write: each task writes its own part files, so
no table passes through the driver or a single task.  Partitioned writes use
dynamic partition overwrite, so a rerun replaces exactly the partitions it
writes and leaves the others as stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airgrid.session import new_work_dir


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


@contextmanager
def open_partitions(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Partitioned writes in this block keep up to ``most`` files open in a task.

    A task otherwise sorts its rows by partition first, which takes more memory
    than all else in a write of rows that are already grouped.  One that meets
    more partitions sorts the rest of its rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def write_partitioned(
    df: DataFrame, path: str, *partition_cols: str, replace_all: bool = False, sort_by: tuple[str, ...] = (), balance: bool = True
) -> str:
    """Write ``df`` partitioned by ``partition_cols``.

    By default only the partitions present in ``df`` are replaced and the
    others stay as stored; ``replace_all`` replaces the whole table.  The mode
    is a write option, so the session's setting is left alone.

    Rows are first rebalanced on the partition columns: a small partition
    becomes one file instead of one per task, and adaptive execution splits a
    large one over several tasks and files.  ``balance=False`` saves that
    shuffle where each task holds few partitions anyway.  Each file is sorted
    by ``sort_by``.
    """
    mode = "static" if replace_all else "dynamic"
    if balance:
        df = df.hint("rebalance", *[F.col(c) for c in partition_cols])
    if sort_by:
        df = df.sortWithinPartitions(*partition_cols, *sort_by)
    with open_partitions(df.sparkSession, 0 if balance or sort_by else 16):
        df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*partition_cols).parquet(path)
    return path


def write_tiles(df: DataFrame, path: str, period: str, place: str, files: int, order: tuple[str, ...] = ()) -> str:
    """Write ``df`` as ``files`` files of about equal size, each covering a few periods and a range of places.

    Periods (dates, say) are cut into about as many slices of equal size as each
    slice is cut into files, so a lookup by period and one by place both skip
    most files.  ``order`` names further columns that tell apart rows of one
    period and place, which lets a very large one be split as well.
    """
    rows = materialize(df, "tiles")
    counts = rows.groupBy(period).count().orderBy(period).collect()  # as many rows as there are periods
    slices = max(1, min(round(files**0.5), len(counts)))
    total, before, starts = sum(r["count"] for r in counts), 0, []
    for r in counts:
        if before * slices >= total * (len(starts) + 1):
            starts.append(r[period])
        before += r["count"]
    number = sum([(F.col(period) >= F.lit(start)).cast("int") for start in starts], F.lit(0))
    tiled = rows.withColumn("slice", number).repartitionByRange(files, "slice", place, period, *order)
    tiled.sortWithinPartitions(period, place, *order).drop("slice").write.mode("overwrite").parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: list, within: tuple[str, ...] = (), **options) -> str:
    """Replace the stored partitions in ``values`` by the rows of ``df``; one without rows any more is emptied.

    Partitions outside ``values`` that ``df`` has rows for are replaced as well; all others stay.
    ``within`` names the partition columns above ``partition_col``, each of which may hold a part of its
    rows; ``options`` are those of ``write_partitioned``.
    """
    levels = [*within, partition_col]
    rows = materialize(df, "replacement")
    write_partitioned(rows, path, *levels, **options)
    stored = read_stored(df, path).where(F.col(partition_col).isin(values))
    folders = stored.select(*levels, F.regexp_extract(F.input_file_name(), "(.*)/", 1).alias("folder")).distinct()
    for gone in folders.join(rows.select(*levels).distinct(), levels, "left_anti").collect():
        rows.drop(*levels).limit(0).write.mode("overwrite").parquet(unquote(gone.folder))
    return path


def read_stored(df: DataFrame, path: str) -> DataFrame:
    """What is stored at ``path``, with the columns and types of ``df``; empty when nothing was written."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_json_lines(df: DataFrame, path: str, column: str) -> str:
    """Append the JSON text in ``column`` to a JSON-lines store, one object per line; stored lines stay."""
    df.select(column).write.mode("append").text(path)
    return path


def export_csv(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Export as CSV with a header line in column order; fails if ``path`` already exists.

    ``partitions`` sets the number of part files (each with its header); by
    default the current partitioning is kept so earlier stages stay parallel.
    """
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work root and read it back, cutting its lineage.

    Used where a stage feeds several later steps, so it is computed once and a
    lost executor never forces recomputation from the raw feeds.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
