"""A table keyed by id that each micro-batch merges into.

The keys are dealt into buckets. A batch rewrites only the buckets that hold
its keys and leaves the files of all others alone, so its cost follows the batch
and not the table. A manifest says which version of each bucket is current. A
replayed batch starts from the same earlier versions, so it leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import OrderKey, first_per_group
from tidewater.sinks.files import BATCH_COLUMN
from tidewater.sinks.manifest import Manifest
from tidewater.storage import exists

BUCKET = "_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """One row per ``keys`` under ``path``: the first in ``order`` of all rows merged so far.

    ``buckets`` is fixed with the first batch; a bucket should stay small enough to be rewritten by one task."""

    path: str
    keys: Sequence[str]
    order: Sequence[OrderKey]
    buckets: int = 32

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch's rows. The reduction is a per-key aggregate combined
        map-side, so a hot key costs one row per task in the shuffle."""
        spark = batch.sparkSession
        rows = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
        touched = {r[0] for r in rows.select(BUCKET).distinct().collect()}
        folders, _ = self._manifest.current(spark, before=batch_id)
        old = self._rows(spark, {b: v for b, v in folders.items() if b in touched})
        if old is not None:
            rows = rows.unionByName(old)
        keep = [c for c in batch.columns if c not in self.keys]
        merged = first_per_group(rows, [BUCKET, *self.keys], self.order, keep=keep)
        version = f"rows/{BATCH_COLUMN}={batch_id}"
        # A bucket's rows come from one task, so a bucket is one file.
        (merged.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(f"{self.path}/{version}"))
        self._manifest.store(spark, {**folders, **dict.fromkeys(touched, version)}, batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current rows, or None before the first merge."""
        rows = self._rows(spark, self._manifest.current(spark)[0])
        return None if rows is None else rows.drop(BUCKET)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(f"{self.path}/manifest", "int")

    def _rows(self, spark: SparkSession, folders: dict) -> DataFrame | None:
        paths = [f"{self.path}/{folder}/{BUCKET}={bucket}" for bucket, folder in folders.items()]
        if not paths:
            return None
        rows = spark.read.parquet(*paths)
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))


def merge_batch_into_delta(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[OrderKey]) -> None:
    """Merge a batch's rows into a keyed Delta table with ``MERGE INTO``,
    touching only the files that hold changed keys.

    ``order`` must run in one direction (all descending: the newest row
    wins). The batch is first reduced to one row per key; a stored row is
    replaced only by a strictly newer one, so a replayed batch changes
    nothing.
    """
    directions = {d for _, d in order}
    if not directions <= {"desc"}:
        raise ValueError("the Delta merge keeps the greatest row: give descending keys")
    winners = first_per_group(batch, keys, order, keep=[c for c in batch.columns if c not in keys])
    spark = batch.sparkSession
    if not exists(spark, path):
        winners.write.format("delta").mode("append").save(path)
        return
    newer = " OR ".join(
        " AND ".join([f"s.`{c}` = t.`{c}`" for c, _ in order[:i]] + [f"s.`{order[i][0]}` > t.`{order[i][0]}`"])
        for i in range(len(order))
    )
    on = " AND ".join(f"t.`{k}` <=> s.`{k}`" for k in keys)
    spark.sql(
        f"MERGE INTO delta.`{path}` AS t USING {{src}} AS s ON {on} "
        f"WHEN MATCHED AND ({newer}) THEN UPDATE SET * "
        f"WHEN NOT MATCHED THEN INSERT *",
        src=winners,
    )
