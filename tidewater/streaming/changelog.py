"""Storing the output of update-mode aggregates.

In update mode each micro-batch emits only the keys whose value changed,
with their new running value. The changelog keeps those rows; the current table
is, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks.files import BATCH_COLUMN
from tidewater.streaming.history import BatchHistory


class Changelog:
    """The updated rows of every batch, one current row per ``keys``."""

    def __init__(self, path: str, keys: Sequence[str], every: int = 20):
        self.keys = list(keys)
        self.history = BatchHistory(path, self._latest, every)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's updated rows; serves as a ``foreachBatch`` function."""
        self.history.add(batch, batch_id)

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The current rows, in the columns of ``schema``."""
        rows = self.history.read(spark)
        return spark.createDataFrame([], schema) if rows is None else self._latest(rows).select(*schema.names)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Per key, the row of the latest batch. Combined map-side, so a key updated in
        every batch costs one row per task in the shuffle."""
        values = [c for c in rows.columns if c not in (*self.keys, BATCH_COLUMN)]
        latest = rows.groupBy(*self.keys).agg(
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN), F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values], BATCH_COLUMN)
