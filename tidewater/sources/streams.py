"""Streaming file readers: each new file in a directory is read once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.records import decode_json_column
from tidewater.sources.files import LOSSLESS_CSV


# Spark skips files this much older than the newest one it has seen, so the bound
# lies beyond any file's age.
MAX_FILE_AGE = "36500d"


def _file_stream(spark: SparkSession, max_files_per_trigger: int | None, glob: str | None):
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def stream_text(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None,
                glob: str | None = None, line_sep: str = "\n") -> DataFrame:
    """Lines of arriving text files, in column ``value``."""
    return _file_stream(spark, max_files_per_trigger, glob).text(directory, lineSep=line_sep)


def stream_json(spark: SparkSession, directory: str, schema: T.StructType, multiline: bool = False,
                max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Arriving JSON files read by Spark's JSON reader with a declared schema."""
    reader = _file_stream(spark, max_files_per_trigger, glob).schema(schema)
    return reader.option("multiLine", str(multiline).lower()).json(directory)


def json_line_records(lines: DataFrame, schema: T.StructType, col: str = "value") -> DataFrame:
    """Typed records of JSON-lines text, one line at a time.

    A blank line gives nothing. A line holding a JSON object (optionally
    followed by a comma or other text) gives one record and a JSON array one
    per element, a null element an all-null record. Any other line -- array
    brackets, fragments of pretty-printed records, lines led by a byte-order
    mark, malformed text -- gives one all-null record, so every such line is
    still counted. Fields not in ``schema`` are dropped.
    """
    parsed = decode_json_column(F.col(col), schema)
    all_null = F.array(F.lit(None).cast(schema))
    records = (
        F.when(F.col(col).rlike(r"^\s*$"), F.array().cast(T.ArrayType(schema)))
        .when(parsed.isNull(), all_null)
        .otherwise(parsed)
    )
    # The outer form keeps the optimizer from copying the parse into an
    # inferred "array not empty" filter, so each line is parsed once.
    exploded = lines.select(F.posexplode_outer(records).alias("_pos", "_r"))
    return exploded.where(F.col("_pos").isNotNull()).select("_r.*")


def stream_json_lines(spark: SparkSession, directory: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Arriving JSON-lines files decoded line by line (see ``json_line_records``)."""
    return json_line_records(stream_text(spark, directory, max_files_per_trigger, glob), schema)


def stream_csv(spark: SparkSession, directory: str, schema: T.StructType | str, sep: str = ",",
               header: bool = False, max_files_per_trigger: int | None = None,
               glob: str | None = None, **options: str) -> DataFrame:
    """Arriving delimited files with a declared schema; an empty field reads as null."""
    reader = _file_stream(spark, max_files_per_trigger, glob).schema(schema)
    opts = {k: v for k, v in LOSSLESS_CSV.items() if k not in ("nullValue", "multiLine")}
    return reader.options(**opts).options(sep=sep, header=str(header).lower(), **options).csv(directory)
