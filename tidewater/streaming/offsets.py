"""Which messages of a topic were delivered, as intervals of offsets.

Consecutive offsets are one interval, so what is remembered grows with the
gaps in a partition's offsets, not with its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sinks.files import BATCH_COLUMN
from tidewater.streaming.history import BatchHistory

# Offsets are sorted in blocks, so one long partition is spread over many tasks. They are matched in
# far smaller ones, since a message is compared with every interval of its block.
BLOCK, MATCHED = 1 << 20, 1 << 10


def block_of(offset: str, size: int = BLOCK):
    return F.expr(f"`{offset}` div {size}")


def numbered_messages(messages: DataFrame) -> DataFrame:
    """Each distinct ``partition`` and ``offset`` with its ``number`` in offset
    order, from 0 in every partition."""
    positions = messages.select("partition", "offset").distinct().withColumn("_block", block_of("offset"))
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = positions.groupBy("partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("partition", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("partition", "_block").orderBy("offset"))
    numbered = positions.withColumn("_inside", inside).join(before, ["partition", "_block"])
    return numbered.select("partition", "offset", (F.col("_before") + F.col("_inside") - 1).alias("number"))


def offset_intervals(messages: DataFrame, *keys: str) -> DataFrame:
    """The intervals of consecutive offsets of numbered messages: ``partition``,
    ``keys``, ``start``, ``stop`` (inclusive) and ``messages``."""
    # Offset and number grow together exactly as long as no offset is missing.
    run = (F.col("offset") - F.col("number")).alias("_run")
    return messages.groupBy("partition", *keys, run).agg(
        F.min("offset").alias("start"), F.max("offset").alias("stop"), F.count(F.lit(1)).alias("messages")
    ).drop("_run")


def merged_intervals(intervals: DataFrame) -> DataFrame:
    """The same offsets in as few intervals as possible."""
    order = Window.partitionBy("partition").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= reached + 1, 0).otherwise(1)
    runs = intervals.withColumn("_apart", apart)
    runs = runs.withColumn("_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("partition", "_run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    ).drop("_run")


def _matched(messages: DataFrame, intervals: DataFrame, how: str, *keep: str) -> DataFrame:
    """A join on the offset's block, so neither side has to fit in memory."""
    blocks = F.explode(F.sequence(block_of("start", MATCHED), block_of("stop", MATCHED)))
    spans = intervals.select(F.col("partition").alias("_p"), F.col("start").alias("_a"), F.col("stop").alias("_b"),
                             blocks.alias("_block"), *keep)
    met = ((F.col("partition") == F.col("_p")) & (block_of("offset", MATCHED) == F.col("_block"))
           & F.col("offset").between(F.col("_a"), F.col("_b")))
    return messages.join(spans, met, how)


def in_intervals(messages: DataFrame, intervals: DataFrame, inside: bool = True) -> DataFrame:
    """The messages whose offset lies in one of the intervals, or with ``inside=False`` in none."""
    return _matched(messages, intervals, "left_semi" if inside else "left_anti")


def labelled(messages: DataFrame, intervals: DataFrame, label: str) -> DataFrame:
    """The messages in the intervals, which do not overlap, with the ``label`` column of theirs."""
    return _matched(messages, intervals, "inner", label).drop("_p", "_a", "_b", "_block")


class DeliveredOffsets:
    """The offsets that each batch delivered, kept in a folder."""

    def __init__(self, path: str):
        self.history = BatchHistory(path, merged_intervals)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The intervals that batches before ``batch_id`` delivered."""
        known = self.history.read(spark, before=batch_id)
        return None if known is None else known.select("partition", "start", "stop")

    def record(self, messages: DataFrame, batch_id: int) -> None:
        intervals = offset_intervals(numbered_messages(messages)).select("partition", "start", "stop")
        self.history.add(intervals.coalesce(1), batch_id)
