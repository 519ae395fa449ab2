"""Jobs over whole JSON documents.

They are the files of a folder, or the rows of a table with columns ``path``
and ``body``. A top-level array gives one record per element, an object one
record, and an unreadable (for example truncated) document none;
``unreadable_documents`` lists these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.relational import project
from tidewater.schemas import COLOR
from tidewater.sources.files import read_json_documents

# Columns of keyed records; their names are SQL keywords.
KEYED = T.StructType([
    T.StructField("array", T.ArrayType(T.LongType())),
    T.StructField("dict", T.StructType([T.StructField("key", T.StringType())])),
    T.StructField("int", T.LongType()),
    T.StructField("string", T.StringType()),
])

# Columns of catalog records, any of which a record may leave out.
BOOK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("series_t", T.StringType()),
    T.StructField("sequence_i", T.LongType()),
    T.StructField("genre_s", T.StringType()),
    T.StructField("inStock", T.BooleanType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("pages_i", T.LongType()),
])


def as_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``schema``'s columns of an inferred table; a field no document had is
    null, and a value that does not fit the column's type (when inference
    widened a field to text) is null rather than an error."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name)
        for f in schema.fields
    ])


def inferred_records(spark: SparkSession, source: str | DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Records of every readable document in ``source``; see ``unreadable_documents`` for the others."""
    return read_json_documents(spark, source, schema).records


def unreadable_documents(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The documents of ``source`` that could not be read, with their file name."""
    return read_json_documents(spark, source).unreadable


def read_json_arrays(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Keyed records with an inferred nested schema: ``array``, ``dict``, ``int``, ``string``."""
    return as_columns(inferred_records(spark, source), KEYED)


def select_array_column(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The ``array`` column of keyed records alone, as read."""
    return project(read_json_arrays(spark, source), "array")


def unnest_keyed_arrays(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """One row per element of each keyed record's ``array``, with its 1-based
    position and the record's other fields; null or empty arrays give none."""
    records = read_json_arrays(spark, source)
    exploded = records.select(F.posexplode("array").alias("_p", "element"),
                              F.col("dict.key").alias("dict_key"), "int", "string")
    return exploded.select((F.col("_p") + 1).cast("int").alias("pos"), "element", "dict_key", "int", "string")


def flatten_color_codes(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Color records with the nested code object flattened into columns."""
    colors = inferred_records(spark, source, COLOR)
    rgba = F.col("code.rgba")
    return colors.select(
        "color", "category", "type",
        F.col("code.hex").alias("hex"),
        F.try_element_at(rgba, F.lit(1)).alias("red"),
        F.try_element_at(rgba, F.lit(2)).alias("green"),
        F.try_element_at(rgba, F.lit(3)).alias("blue"),
        F.try_element_at(rgba, F.lit(4)).alias("alpha"),
        F.col("other.type").alias("other_type"),
    )


def read_books_catalog(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Catalog records with an inferred schema, one row per book; a field a
    record leaves out is null and near-identical records stay apart."""
    return as_columns(inferred_records(spark, source), BOOK)
