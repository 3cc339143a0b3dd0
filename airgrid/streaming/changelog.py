"""An upsert store for streaming results, written exactly once per micro-batch.

Each micro-batch of updated rows is written to its own partition
``batch_id=<n>`` with dynamic partition overwrite.  If a query stops part way
and restarts from its checkpoint, the replayed batch overwrites its own
partition, so no row is lost or counted twice.  The current table holds
the latest version of each key (``max_by`` over the batch number) or, for a
table of partial results such as sums or maxima, their combination; both combine
partially before the shuffle.  ``compact`` rewrites the current table as a new
base so the change log stays short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


class ChangelogTable:
    """Keyed upsert table on shared storage, fed by ``foreachBatch``.

    ``schema`` declares its columns, so that a table without rows can be read.
    ``combine`` is the aggregate, such as ``F.sum`` or ``F.max``, that merges the
    values of a key from different batches; without it the latest batch replaces
    the others.
    """

    def __init__(self, path: str, key: list[str], schema: str, combine: Callable[[str], Column] | None = None):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.combine = combine

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def writer(self, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing each micro-batch's rows (after ``transform``) to its partition."""

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = transform(batch) if transform else batch
            out = rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(
                self.log_path
            )

        return write

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/snapshot"

    def _log(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, {BATCH} bigint"
        try:
            return spark.read.schema(schema).parquet(self.log_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)  # no batch has run yet

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` as the next batch, for jobs outside a stream; stored batches stay as they are."""
        last = self._log(rows.sparkSession).agg(F.max(BATCH)).first()[0]
        self.writer()(rows, 0 if last is None else last + 1)

    def is_empty(self, spark: SparkSession) -> bool:
        return self._log(spark).isEmpty()

    def _last_snapshot(self, spark: SparkSession) -> int | None:
        try:
            snapshots = spark.read.parquet(self.snapshot_path)
        except AnalysisException:
            return None
        return snapshots.agg(F.max("upto")).first()[0]

    def current(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        log = self._log(spark)
        values = [c for c in log.columns if c not in self.key and c != BATCH]
        upto = self._last_snapshot(spark)
        if upto is not None:
            base = (
                spark.read.parquet(self.snapshot_path)
                .where(F.col("upto") == upto)
                .select(*self.key, *values, F.col("upto").cast("bigint").alias(BATCH))
            )
            log = base.unionByName(log.where(F.col(BATCH) > upto).select(*self.key, *values, BATCH))
        if self.combine:
            return log.groupBy(*self.key).agg(*[self.combine(c).alias(c) for c in values])
        latest = log.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
        return latest.select(*self.key, *[F.col(f"v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int | None:
        """Snapshot the current table at the last written batch; returns that batch id."""
        last = self._log(spark).agg(F.max(BATCH)).first()[0]
        if last is None:
            return None
        snapshot = self.current(spark).withColumn("upto", F.lit(last).cast("bigint"))
        snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(
            self.snapshot_path
        )
        return last
