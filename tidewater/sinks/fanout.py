"""Writing one micro-batch to several sinks, safely under replay."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sinks import files as sinks


@dataclass(frozen=True)
class Sink:
    """One output of the fan-out: a kind (``lake``, ``json``, ``csv``,
    ``parquet``) and a folder. ``fmt`` is the lake table's format."""

    kind: str
    path: str
    fmt: str = "parquet"
    files: int | None = None
    options: dict = field(default_factory=dict)

    def write(self, df: DataFrame, batch_id: int | Column | None) -> None:
        if self.kind == "lake":
            sinks.append_lake(df, self.path, self.fmt, batch_id=batch_id, files=self.files)
        elif self.kind == "json":
            sinks.append_json(df, self.path, batch_id=batch_id, files=self.files, **self.options)
        elif self.kind == "csv":
            sinks.append_csv(df, self.path, batch_id=batch_id, files=self.files, **self.options)
        elif self.kind == "parquet":
            sinks.append_parquet(df, self.path, batch_id=batch_id, files=self.files)
        else:
            raise ValueError(f"unknown sink kind {self.kind!r}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        kind = self.fmt if self.kind == "lake" else self.kind
        return sinks.read_folder(spark, kind, self.path, schema)


def standard_sinks(root: str, lake_fmt: str = "parquet", files: int | None = None) -> list[Sink]:
    """The four sinks of the ingest pipeline, in write order: lake table,
    JSON folder, CSV folder, Parquet folder."""
    return [
        Sink("lake", f"{root}/lake", fmt=lake_fmt),
        Sink("json", f"{root}/json", files=files),
        Sink("csv", f"{root}/csv", files=files),
        Sink("parquet", f"{root}/parquet"),
    ]


def fan_out(df: DataFrame, targets: Sequence[Sink], batch_id: int | Column | None = None,
            columns: Sequence[str] | None = None,
            level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
            after: Callable[[DataFrame], None] | None = None) -> None:
    """Write ``df`` (its ``columns``, when given) to every sink in order,
    computing it once.

    The batch is persisted before the first write and released after the last
    step, even when a write fails; ``after`` runs on the kept batch once every
    sink is written. With a batch id each write replaces that batch's
    partition, so a retried or replayed batch leaves every sink unchanged.
    Sinks converge after a retry but are not atomic with each other.
    """
    kept = df.persist(level)
    try:
        out = kept.select(*columns) if columns else kept
        for target in targets:
            target.write(out, batch_id)
        if after is not None:
            after(kept)
    finally:
        kept.unpersist()
