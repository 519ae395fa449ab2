"""Which folder holds each part of a table whose parts are rewritten one by one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidewater.sinks.files import BATCH_COLUMN, append_parquet
from tidewater.storage import partition_values


@dataclass(frozen=True)
class Manifest:
    """One small file per version, stored after the parts are written. A write
    that stops before leaves readers with the version they had. ``part`` is the SQL type of a part's name."""

    path: str
    part: str

    def current(self, spark: SparkSession, before: int | None = None) -> tuple[dict, int]:
        """The folder of each part in the newest version (below ``before``, when given), and that version; -1 without any."""
        versions = [int(v) for v in partition_values(spark, self.path, BATCH_COLUMN)]
        latest = max((v for v in versions if before is None or v < before), default=-1)
        if latest < 0:
            return {}, -1
        rows = spark.read.parquet(f"{self.path}/{BATCH_COLUMN}={latest}").collect()
        return {r.part: r.folder for r in rows}, latest

    def store(self, spark: SparkSession, folders: dict, version: int) -> None:
        rows = spark.createDataFrame([*folders.items()], f"part {self.part}, folder string")
        append_parquet(rows, self.path, batch_id=version, files=1)
