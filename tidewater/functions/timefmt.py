"""Timestamp text in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text with microseconds and a literal UTC designator.
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def utc_text_trimmed_millis(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, then ``.`` and the milliseconds without
    trailing zeros; nothing after the seconds when the milliseconds are zero.

    The milliseconds since 1970 are added to a time without zone, so clock
    changes of the session's zone play no part."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", F.unix_millis(ts), epoch).cast("string")
