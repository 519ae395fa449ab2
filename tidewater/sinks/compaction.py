"""Keep a folder of many small batches as few large files per day.

Each run rewrites only the days that new batches touch, into a folder of its
own, and then stores a manifest: one small file that says which folder holds
each day and up to which batch the landed rows are included. Readers follow
the newest manifest, so a run that stops midway changes nothing for them, and the
next run starts from the same state. Folders that no manifest names any more
can be expired by the storage; nothing is deleted here.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.files import BATCH_COLUMN
from tidewater.sinks.manifest import Manifest
from tidewater.storage import partition_values


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


@dataclass(frozen=True)
class DailyFiles:
    """The rows of the batches under ``landing``, kept by UTC day of ``time`` under ``path``.

    ``landing`` holds Parquet files by batch id, as the appends write them, and ids
    only grow. A day of up to ``rows_per_file`` rows is one file; a larger one has several,
    none of them larger."""

    landing: str
    path: str
    time: str = "timestamp"
    rows_per_file: int = 5_000_000

    def compact(self, spark: SparkSession) -> bool:
        """Include all batches landed since the last run; returns whether there were any."""
        folders, included = self._manifest.current(spark)
        fresh = self._landed(spark, included)
        if fresh is None:
            return False
        latest = max(int(v) for v in partition_values(spark, self.landing, BATCH_COLUMN))
        fresh = fresh.where(F.col(BATCH_COLUMN) <= latest).drop(BATCH_COLUMN)
        touched = {r.day for r in fresh.select(utc_day(self.time).alias("day")).distinct().collect()}
        old = self._files(spark, {day: name for day, name in folders.items() if day in touched})
        rows = fresh if old is None else fresh.unionByName(old)
        rows = rows.withColumn("day", utc_day(self.time))

        sizes = rows.groupBy(F.col("day").alias("_day")).agg(F.ceil(F.count(F.lit(1)) / self.rows_per_file).alias("_parts"))
        # Rows of a large day are dealt in turn, so repeated rows do not pile up in one file.
        rows = rows.withColumn("_row", F.monotonically_increasing_id())
        rows = rows.join(F.broadcast(sizes), F.col("day").eqNullSafe(F.col("_day"))).withColumn("_part", F.pmod("_row", "_parts"))
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        (rows.repartition("day", "_part").drop("_day", "_row", "_parts", "_part").write.partitionBy("day")
         .option("maxRecordsPerFile", self.rows_per_file).parquet(f"{self.path}/{folder}"))

        self._manifest.store(spark, {**folders, **dict.fromkeys(touched, folder)}, latest)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Every landed row with its ``day``: the compacted days and the batches that came later."""
        folders, included = self._manifest.current(spark)
        parts = [self._files(spark, folders), self._landed(spark, included)]
        parts = [p.drop(BATCH_COLUMN) for p in parts if p is not None]
        if not parts:
            raise FileNotFoundError(f"nothing has landed in {self.landing}")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.withColumn("day", utc_day(self.time))

    @property
    def _manifest(self) -> Manifest:
        return Manifest(f"{self.path}/manifest", "date")

    def _landed(self, spark: SparkSession, included: int) -> DataFrame | None:
        """The batches after ``included``."""
        if not any(int(v) > included for v in partition_values(spark, self.landing, BATCH_COLUMN)):
            return None
        return spark.read.parquet(self.landing).where(F.col(BATCH_COLUMN) > included)

    def _files(self, spark: SparkSession, folders: dict) -> DataFrame | None:
        """The compacted rows of these days."""
        name = lambda day: "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        paths = [f"{self.path}/{folder}/day={name(day)}" for day, folder in folders.items()]
        return spark.read.parquet(*paths) if paths else None
