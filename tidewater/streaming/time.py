"""Event time: lateness bounds and event-time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_lateness(df: DataFrame, col: str = "timestamp", delay: str = "10 minutes") -> DataFrame:
    """Declare ``col`` as event time with a lateness bound.

    Rows are dropped for lateness only by a stateful operator that follows
    (a windowed aggregate, a deduplication); stateless steps keep them. On a
    batch DataFrame this is a no-op.
    """
    return df.withWatermark(col, delay)


def window_of(time: str, size: str, slide: str | None = None) -> Column:
    """Half-open event-time windows ``[start, start + size)`` whose starts are
    multiples of ``slide`` (or ``size``) since the epoch, in UTC."""
    return F.window(time, size, slide) if slide else F.window(time, size)


def windowed_agg(df: DataFrame, time: str, size: str, slide: str | None, keys: Sequence[str],
                 *aggs: Column) -> DataFrame:
    """Aggregates per event-time window and key, with flat ``window_start`` and
    ``window_end`` columns. With a slide shorter than the size each row counts
    in ``size / slide`` windows."""
    grouped = df.groupBy(window_of(time, size, slide).alias("_w"), *keys).agg(*aggs)
    return grouped.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *keys,
        *[c for c in grouped.columns if c not in ("_w", *keys)],
    )


def sliding_count(df: DataFrame, time: str, keys: Sequence[str], size: str = "10 minutes",
                  slide: str = "5 minutes", name: str = "count") -> DataFrame:
    """Rows per key in sliding event-time windows; on a stream this is the
    stateful operator that drops rows arriving behind the watermark."""
    return windowed_agg(df, time, size, slide, keys, F.count(F.lit(1)).alias(name))
