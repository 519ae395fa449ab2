"""Rows that batches add over time, merged now and then.

Every batch stores its own rows; a replayed batch replaces them. Every few
batches all rows so far are merged into one copy, so reading the current state
takes that copy and the few batches after it, however long the history is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.files import BATCH_COLUMN, append_parquet
from tidewater.storage import exists, partition_values

# Name of the batch column inside a merged copy, whose folder has a batch id of its own.
WRITTEN = "_written_by"


@dataclass(frozen=True)
class BatchHistory:
    """``merge`` shortens rows, which carry the id of their batch in ``batch_id``,
    without changing what they mean; ``every`` so many batches it is applied."""

    path: str
    merge: Callable[[DataFrame], DataFrame]
    every: int = 20

    def add(self, rows: DataFrame, batch_id: int) -> None:
        append_parquet(rows, f"{self.path}/changes", batch_id=batch_id)
        if (batch_id + 1) % self.every:
            return
        # A replayed batch must not build on the copy that its first run left.
        known = self._read(rows.sparkSession, batch_id + 1, batch_id)
        if known is not None:
            merged = self.merge(known).withColumnRenamed(BATCH_COLUMN, WRITTEN)
            append_parquet(merged, f"{self.path}/merged", batch_id=batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The rows of all batches (below ``before``, when given), or None without any."""
        return self._read(spark, before, before)

    def _read(self, spark: SparkSession, before: int | None, merged_before: int | None) -> DataFrame | None:
        copies = [int(v) for v in partition_values(spark, f"{self.path}/merged", BATCH_COLUMN)]
        latest = max((c for c in copies if merged_before is None or c < merged_before), default=None)
        rows = None
        if latest is not None:
            copy = spark.read.parquet(f"{self.path}/merged/{BATCH_COLUMN}={latest}")
            rows = copy.withColumnRenamed(WRITTEN, BATCH_COLUMN)
        if exists(spark, f"{self.path}/changes"):
            later = spark.read.parquet(f"{self.path}/changes")
            if latest is not None:
                later = later.where(F.col(BATCH_COLUMN) > latest)
            if before is not None:
                later = later.where(F.col(BATCH_COLUMN) < before)
            rows = later if rows is None else rows.unionByName(later)
        return rows
