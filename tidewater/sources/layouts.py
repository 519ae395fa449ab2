"""Records of JSON files whose layout differs from file to file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.messages import is_all_null
from tidewater.functions.records import decode_json_column


def array_elements(text: Column) -> Column:
    """The elements of a text that is one valid JSON array and nothing else, as
    variants; null for any other text."""
    # The parser stops after the first complete value. Text after it breaks one of these
    # two wrappings at least: it cannot go on both an object and an array.
    whole = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone & text.rlike(r"^\s*\["), F.try_variant_get(whole, "$.a", "array<variant>"))


def record_of(element: Column, schema: T.StructType) -> Column:
    """An object's fields in the declared types; missing and mistyped ones, and those out of range, are null."""

    def field(f: T.StructField) -> Column:
        value = F.try_variant_get(element, f"$.{f.name}", "variant")
        written_as = "STRING" if isinstance(f.dataType, T.StringType) else "BIGINT"
        typed = F.try_variant_get(element, f"$.{f.name}", f.dataType.simpleString())
        return F.when(F.schema_of_variant(value) == written_as, typed).alias(f.name)

    return F.struct(*[field(f) for f in schema.fields])


def read_json_files(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every record of the JSON files under ``folder``, with the ``path`` of its file.

    A file that is one JSON array gives one record per object in it, however
    it is spread over lines. Any other file is read line by line: a line gives the records
    of its JSON object or array, or none. Records without any field of
    ``schema`` (text and whole numbers) are left out.

    Whether a file is an array shows only at its end, so each file is parsed in one task and
    must fit its memory. It is read once.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    files = files.select(F.col("_metadata.file_path").alias("path"), "value")
    no_line, no_element = F.lit(None).cast("string"), F.lit(None).cast("variant")
    elements = F.transform(array_elements(F.col("value")), lambda e: F.struct(e.alias("element"), no_line.alias("line")))
    lines = F.transform(F.split("value", "\n"), lambda x: F.struct(no_element.alias("element"), x.alias("line")))
    parts = files.select("path", F.explode(F.coalesce(elements, lines)).alias("_part"))
    element, line = F.col("_part.element"), F.col("_part.line")
    is_object = F.schema_of_variant(element).startswith("OBJECT")
    records = F.when(is_object, F.array(record_of(element, schema))).when(line.isNotNull(), decode_json_column(line, schema))
    records = parts.select("path", F.explode(records).alias("_record"))
    return records.where(~is_all_null(F.col("_record"), schema)).select("path", "_record.*")
