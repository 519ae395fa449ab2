"""Decoding message payloads into typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.records import decode_json_column

# Envelope columns a decoded record keeps by default: its message position and time.
POSITION = ("partition", "offset", "timestamp")


def message_records(messages: DataFrame, schema: T.StructType, carry: Sequence[str] = POSITION,
                    element: str | None = "element", col: str = "value") -> DataFrame:
    """One row per record of each message payload.

    The payload is UTF-8 JSON: an object is one record, an array one per
    element (a null element is an all-null record), ``{}`` an all-null
    record; null, blank, malformed, truncated, scalar, byte-order-marked and
    ``[]`` payloads give none. Each record carries the ``carry`` envelope
    columns and, with ``element``, its 1-based array position (1 for an
    object). A pure per-row step: no shuffle.
    """
    carry = list(carry)
    decoded = messages.select(*carry, decode_json_column(col, schema).alias("_recs"))
    # The outer form keeps the optimizer from copying the parse into an
    # inferred "array not empty" filter, so each payload is parsed once.
    exploded = (decoded.select(*carry, F.posexplode_outer("_recs").alias("_pos", "_r"))
                .where(F.col("_pos").isNotNull()))
    if element is None:
        return exploded.select("_r.*", *carry)
    return exploded.select("_r.*", *carry, (F.col("_pos") + 1).cast("int").alias(element))


def is_all_null(record, schema: T.StructType):
    """Whether a decoded record is null or has only null fields."""
    cond = record.isNull()
    every = F.lit(True)
    for f in schema.fields:
        every = every & record[f.name].isNull()
    return cond | every
