"""Record-level helpers: JSON encoding and decoding, unnesting, nesting, casts.

All of them are built-in column expressions, so they stay inside whole-stage
code generation and run on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timefmt import ISO_MICROS_UTC

# Options that make JSON text exact: microsecond UTC timestamps, null fields left out.
JSON_TEXT_OPTIONS = {
    "timestampFormat": ISO_MICROS_UTC,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def as_text(col: Column | str) -> Column:
    """Bytes or text as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def encode_json(df: DataFrame, cols: Sequence[str] | None = None, keep: Iterable[str] = (),
                name: str = "value") -> DataFrame:
    """Pack each row into one compact JSON object text in column ``name``,
    next to the ``keep`` columns.

    The object holds ``cols`` (default: every column) in that order; null
    fields are left out, so an all-null row encodes as ``{}``; non-ASCII text
    is written as itself.
    """
    cols = list(cols) if cols is not None else list(df.columns)
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_TEXT_OPTIONS)
    return df.select(*[F.col(k) for k in keep], payload.alias(name))


def decode_json_column(col: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON payload into an array of typed records.

    A lone object becomes a one-element array and a JSON array keeps its
    elements (a null element stays null). Malformed, truncated, scalar, null or
    blank payloads give null; ``[]`` gives an empty array. Missing, mistyped or
    out-of-range fields are null and unknown fields are ignored; text after a
    complete JSON value is ignored. Single quotes and ``NaN`` are malformed.
    """
    c = F.col(col) if isinstance(col, str) else col
    is_text = {f.name: isinstance(f.dataType, T.StringType) for f in schema.fields}
    # The reader turns any value into text, so text fields are read as variants first.
    read_as = T.StructType([T.StructField(f.name, T.VariantType() if is_text[f.name] else f.dataType) for f in schema.fields])
    records = F.from_json(as_text(c), T.ArrayType(read_as), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def typed(r: Column) -> Column:
        text = lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        return F.when(r.isNotNull(), F.struct(*[(text(r[n]) if is_text[n] else r[n]).alias(n) for n in schema.names]))

    return F.transform(records, typed)


def decode_json(df: DataFrame, schema: T.StructType, col: str = "value",
                name: str = "records") -> DataFrame:
    """Add column ``name`` holding the decoded array of records of ``col``."""
    return df.withColumn(name, decode_json_column(col, schema))


def unnest(df: DataFrame, col: str, keep: Iterable[str] = (), position: str | None = None) -> DataFrame:
    """One row per array element; the element's struct fields become columns.

    Rows whose array is null or empty give no row. ``keep`` columns are carried
    along; ``position``, when given, names a 1-based element position column.
    A null element yields a row whose fields are all null.
    """
    keep = list(keep)
    if position is None:
        exploded = df.select(*keep, F.explode(col).alias("_r"))
        return exploded.select("_r.*", *keep)
    exploded = df.select(*keep, F.posexplode(col).alias("_pos", "_r"))
    return exploded.select("_r.*", *keep, (F.col("_pos") + 1).cast("int").alias(position))


def cast_columns(df: DataFrame, **types: str) -> DataFrame:
    """Cast the named columns, keeping column order; binary to string decodes UTF-8."""
    out = []
    for c in df.columns:
        if c in types:
            target = types[c]
            if target == "string" and isinstance(df.schema[c].dataType, T.BinaryType):
                out.append(as_text(c).alias(c))
            else:
                out.append(F.col(c).cast(target).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def nest(df: DataFrame, parent: dict[str, str], children: dict[str, str],
         parent_name: str = "parent", children_name: str = "children") -> DataFrame:
    """Group child rows under their parent: one row per parent with a sorted
    array of child structs (ascending by the child fields in order, nulls
    first); repeated children are kept.

    ``parent`` and ``children`` map output field names to source columns. The
    whole child array of a parent is one row, so a parent's children must fit
    in one task's memory; aggregation is partial, so a hot parent is combined
    map-side before the shuffle.
    """
    p = F.struct(*[F.col(src).alias(dst) for dst, src in parent.items()])
    ch = F.struct(*[F.col(src).alias(dst) for dst, src in children.items()])
    return (
        df.groupBy(p.alias(parent_name))
        .agg(F.sort_array(F.collect_list(ch)).alias(children_name))
    )
