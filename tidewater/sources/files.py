"""Batch readers for literal rows, text, CSV, JSON and Parquet."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timefmt import ISO_MICROS_UTC
from tidewater.storage import new_run_dir

# CSV options that keep values exactly: no trimming, null apart from empty
# text, quotes doubled, microsecond UTC timestamps, records that span lines.
LOSSLESS_CSV = {
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "multiLine": "true",
}

# JSON options that keep timestamps to the microsecond with their zone.
LOSSLESS_JSON = {
    "timestampFormat": ISO_MICROS_UTC,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

CORRUPT = "_corrupt_record"

# Endings of compressed files that Spark's text reader unpacks.
PACKED = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")


def from_records(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A small typed table, such as a lookup, from literal rows; nulls are kept."""
    return spark.createDataFrame(list(rows), schema)


def read_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line in column ``value``, exactly as stored, without the separator."""
    return spark.read.text(path, lineSep=line_sep)


def read_csv(spark: SparkSession, path: str, infer: bool = False, schema: T.StructType | str | None = None,
             header: bool = True, sep: str = ",", lossless: bool = True, **options: str) -> DataFrame:
    """Delimited files with header names.

    Without ``infer`` or ``schema`` every column is a string. ``lossless`` reads
    files written with the same option set (see ``LOSSLESS_CSV``). Records may end
    in LF or CR LF: the reader goes by the first line end of a file, its header's. Each
    file is read by one task; ``read_csv_records`` splits large ones.
    """
    reader = spark.read.options(**(LOSSLESS_CSV if lossless else {}))
    reader = reader.options(header=str(header).lower(), sep=sep, **options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, multiline: bool = False,
              schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """JSON lines, or whole documents with ``multiline`` (a top-level array
    gives one row per element). The schema is inferred unless given."""
    reader = spark.read.options(**LOSSLESS_JSON).option("multiLine", str(multiline).lower()).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


@dataclass
class JsonDocuments:
    """Records read from whole JSON documents, and the documents that failed."""

    records: DataFrame
    unreadable: DataFrame


def _whole_texts(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as one text ``value``, with its name in ``_file``."""
    named = lambda files, text: files.select(F.input_file_name().alias("_file"), text.alias("value"))
    # The text reader unpacks compressed files, but takes several times longer to open one than the binary reader.
    packed = spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*.{{{','.join(PACKED)}}}")
    plain = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    plain = plain.where(~F.col("path").rlike(rf"\.({'|'.join(PACKED)})$"))
    return named(plain, F.col("content").cast("string")).unionByName(named(packed, F.col("value")))


def _gathered(texts: DataFrame) -> DataFrame:
    """``texts`` stored in few files in the shared folder, since opening many small ones takes far longer than reading them."""
    path = new_run_dir(texts.sparkSession, "documents")
    texts.repartition("_file").write.parquet(path)
    return texts.sparkSession.read.schema(texts.schema).parquet(path)


def infer_json_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> T.StructType:
    """The schema Spark infers from the documents under ``path`` (fields
    sorted by name), without the corrupt-record column. Inference reads every
    document unless ``sampling_ratio`` is below 1; a field that no sampled
    document holds is then left out."""
    return _inferred(_whole_texts(spark, path), sampling_ratio)


def _inferred(texts: DataFrame, sampling_ratio: float) -> T.StructType:
    # Spark's multi-line reader opens files one by one to infer; these texts are read many to a task.
    values = texts.select("value").rdd.map(lambda row: row[0])
    reader = texts.sparkSession.read.options(**LOSSLESS_JSON).option("samplingRatio", str(sampling_ratio))
    return T.StructType([f for f in reader.json(values).schema.fields if f.name != CORRUPT])


def read_json_documents(spark: SparkSession, source: str | DataFrame, schema: T.StructType | None = None,
                        sampling_ratio: float = 1.0, observation: Observation | None = None) -> JsonDocuments:
    """Read every file under the folder ``source`` as one JSON document. Many small documents are
    read far faster from a table with the name of each in ``path`` and its text in ``body``.

    A top-level array gives one record per element, an object one record, and
    an unreadable (for example truncated) document none; those documents are
    listed in ``unreadable`` by file name. An ``observation`` counts them as its metric
    ``unreadable`` while ``records`` are read, so with a given schema each document is read once. The schema is inferred from all
    documents (fields sorted by name) unless given; each file is then opened once, and later steps read a
    stored copy of the texts, while a table is read twice. Each document is parsed in one task, so a single document must fit a task's memory.
    """
    if isinstance(source, str):
        texts = _whole_texts(spark, source)
        texts = _gathered(texts) if schema is None else texts
    else:
        texts = source.select(F.col("path").alias("_file"), F.col("body").alias("value"))
    if schema is None:
        schema = _inferred(texts, sampling_ratio)
    docs = texts.select("_file", F.from_json("value", T.ArrayType(schema), LOSSLESS_JSON).alias("_recs"))
    failed = F.count(F.when(F.col("_recs").isNull(), 1)).alias("unreadable")
    read = docs.observe(observation, failed) if observation else docs
    # The outer form keeps the optimizer from parsing again in an inferred "array not empty" filter.
    records = read.select(F.posexplode_outer("_recs").alias("_pos", "_r")).where(F.col("_pos").isNotNull()).select("_r.*")
    return JsonDocuments(records, docs.where(F.col("_recs").isNull()).select("_file"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan; filters and column choices reach the file reader."""
    return spark.read.parquet(path)
