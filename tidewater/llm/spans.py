"""Matches of a pattern with their positions, in built-in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as an array of
    ``start``, ``end`` (code points, end exclusive) and ``value``, the text of
    ``group``. The pattern must not match an empty string."""
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.char_length(item["gap"])
        end = start + F.char_length(item["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    items = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    found = F.aggregate(items, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(empty)
