"""Appends to file folders, catalog tables and lake tables; exports.

Appends that carry a ``batch_id`` are idempotent: the rows of a batch go to
the folder's ``batch_id=<n>`` partition and replace it, so writing the same
batch again leaves the folder unchanged. Without a batch id they are plain
appends. The id may be a column, which writes several batches at once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.files import LOSSLESS_CSV, LOSSLESS_JSON
from tidewater.storage import exists

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"

_CSV_WRITE = {k: v for k, v in LOSSLESS_CSV.items() if k != "multiLine"}


def _spread(df: DataFrame, files: int | None) -> DataFrame:
    """``files`` output files per write: a round-robin shuffle, so upstream
    work keeps its parallelism (unlike ``coalesce``)."""
    return df.repartition(int(files)) if files else df


def _writer(df: DataFrame, batch_id: int | Column | None, files: int | None):
    if batch_id is None:
        return _spread(df, files).write.mode("append")
    number = batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id))
    keyed = _spread(df, files).withColumn(BATCH_COLUMN, number)
    return (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN))


def append_parquet(df: DataFrame, path: str, batch_id: int | Column | None = None, files: int | None = None) -> None:
    """Append Parquet files, keeping the input's parallelism unless ``files`` is set."""
    _writer(df, batch_id, files).parquet(path)


def append_json(df: DataFrame, path: str, batch_id: int | Column | None = None, files: int | None = None,
                **options: str) -> None:
    """Append JSON lines; timestamps keep microseconds and zone, nulls are left out.
    ``options`` add writer options, such as ``compression``."""
    _writer(df, batch_id, files).options(**LOSSLESS_JSON).options(**options).json(path)


def append_csv(df: DataFrame, path: str, sep: str = ",", header: bool = False,
               batch_id: int | Column | None = None, files: int | None = None, **options: str) -> None:
    """Append delimited text that reads back unchanged with ``LOSSLESS_CSV``:
    null apart from empty text, spaces, quotes and line breaks kept.
    ``options`` add writer options, such as ``quoteAll``."""
    writer = _writer(df, batch_id, files).options(**_CSV_WRITE)
    writer.options(sep=sep, header=str(header).lower(), **options).csv(path)


def delta_configured(spark: SparkSession) -> bool:
    """Whether the session has the Delta Lake extension configured."""
    extensions = spark.conf.get("spark.sql.extensions", "") or ""
    return "delta" in extensions.lower()


def lake_format(spark: SparkSession, requested: str | None = None) -> str:
    """The format of the lake table: ``requested``, else Delta when the session
    has the Delta extension configured, else Parquet (logged as a warning)."""
    if requested:
        return requested
    if delta_configured(spark):
        return "delta"
    log.warning("Delta Lake is not configured in this session; the lake table is written as Parquet")
    return "parquet"


def append_lake(df: DataFrame, path: str, fmt: str = "delta", batch_id: int | None = None,
                app_id: str | None = None, files: int | None = None) -> None:
    """Append to a lake table by path.

    With Delta each append is one commit; with a batch id and an application
    id it is an idempotent transaction (``txnAppId``/``txnVersion``), so a
    replayed batch is skipped. Other formats fall back to the batch-partition
    replacement of plain folders.
    """
    if fmt == "delta":
        writer = _spread(df, files).write.format("delta").mode("append")
        if batch_id is not None:
            writer = writer.option("txnAppId", app_id or path).option("txnVersion", int(batch_id))
        writer.save(path)
        return
    _writer(df, batch_id, files).format(fmt).save(path)


def replace_batch(df: DataFrame, path: str, fmt: str, batch_id: int, **options: str) -> None:
    """Put the rows of ``df``, even if there are none, in the place of those of one batch."""
    base = {"csv": _CSV_WRITE, "json": LOSSLESS_JSON}.get(fmt, {})
    writer = df.write.format(fmt).mode("overwrite").options(**base).options(**options)
    writer.save(f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def append_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Append to a named catalog table, creating it on the first append.
    With ``path`` the table's files live there (an external table)."""
    writer = df.write.format(fmt).mode("append")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def export(df: DataFrame, path: str, fmt: str, files: int | None = None, **options: str) -> None:
    """Write ``df`` to a new folder in a chosen format.

    Fails, writing nothing, when ``path`` exists (Spark's ``errorifexists``
    mode checks before any task runs). ``files`` fixes the number of data
    files; one file means one writing task. CSV and JSON use the lossless
    option sets unless overridden.
    """
    base = {"csv": _CSV_WRITE, "json": LOSSLESS_JSON}.get(fmt, {})
    _spread(df, files).write.format(fmt).mode("errorifexists").options(**base).options(**options).save(path)


def convert(spark: SparkSession, src: str, dst: str, src_format: str = "parquet", dst_format: str = "csv",
            files: int | None = None, **options: str) -> None:
    """Convert a dataset between formats, for example Parquet to CSV with a header."""
    export(spark.read.format(src_format).load(src), dst, dst_format, files, **options)


def read_folder(spark: SparkSession, kind: str, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by the appends above, as ``schema``'s columns; a
    folder nothing was written to reads as an empty table."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    if kind == "json":
        df = spark.read.options(**LOSSLESS_JSON).schema(schema).json(path)
    elif kind == "csv":
        # Without a header the first line break may lie in a value, so it cannot tell the separator.
        df = spark.read.options(**LOSSLESS_CSV, lineSep="\n").schema(schema).csv(path)
    else:
        df = spark.read.format(kind).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
