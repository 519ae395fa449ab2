"""Ingest a backlog in batches of bounded size, with a ledger.

The messages that no earlier batch delivered are numbered per partition in
offset order and cut into batches. This plan is stored before its first batch
runs, and a batch enters the ledger after its last sink is written. A run that
stops in between continues with the planned batch that the ledger lacks; its
sinks replace what the first attempt left.

Small batches run together, up to ``TOGETHER`` messages of a partition, since each
job costs time however little it handles. Every batch still has its own folder in each sink and its own ledger
entry, and can be run again alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.messages import POSITION, is_all_null, message_records
from tidewater.sinks.fanout import Sink, fan_out
from tidewater.sinks.files import BATCH_COLUMN, append_parquet
from tidewater.sources.topics import distinct_messages
from tidewater.storage import exists, partition_values
from tidewater.streaming.history import BatchHistory
from tidewater.streaming.offsets import in_intervals, labelled, merged_intervals, numbered_messages, offset_intervals

#: Messages of a partition that batches running together may hold, and those that one file of a batch may.
TOGETHER, IN_FILE = 500_000, 50_000

LEDGER = T.StructType([T.StructField(name, T.IntegerType() if name == "partition" else T.LongType()) for name in (
    BATCH_COLUMN, "partition", "first_offset", "last_offset", "messages", "records", "set_aside")])


@dataclass(frozen=True)
class BoundedIngest:
    """Ingest ``messages``, the envelopes of one topic read as a table, into ``sinks``.

    A batch takes at most ``size`` messages of each partition. ``state`` is
    the folder of this ingest's plans and ledger; a later run with the same
    folder takes up the messages that came since, wherever their offsets lie."""

    messages: DataFrame
    schema: T.StructType
    sinks: Sequence[Sink]
    state: str
    size: int

    @property
    def spark(self) -> SparkSession:
        return self.messages.sparkSession

    def run(self, after: Callable[[int], None] | None = None) -> None:
        """Process every message that is not in the ledger yet. With ``after``, which runs between
        batches, they run one by one, as they do into a lake table that commits each batch."""
        alone = after is not None or any(sink.fmt == "delta" for sink in self.sinks)
        at_once = 1 if alone else max(1, TOGETHER // self.size)
        while batches := self._pending() or self._plan():
            for k in range(0, len(batches), at_once):
                self.process(*batches[k : k + at_once])
                if after is not None:
                    after(batches[k])

    def process(self, *batch_ids: int) -> None:
        """Run planned batches, for the first time or again: their messages, and so their output, are fixed."""
        plan = self._plans().where(F.col("planned").isin(*batch_ids)).drop(BATCH_COLUMN).withColumnRenamed("planned", BATCH_COLUMN)
        first, last = plan.agg(F.min("start"), F.max("stop")).first()
        # The plain range lets the scan skip files; the intervals say exactly which messages belong.
        near = self.messages.where(F.col("offset").between(first, last))
        messages = distinct_messages(labelled(near, plan, BATCH_COLUMN))
        records = message_records(messages, self.schema, carry=(*POSITION, BATCH_COLUMN))
        if len(batch_ids) > 1:
            # A small batch is one file in each sink.
            part = F.pmod("partition", F.lit(-(-self.size // IN_FILE)))
            records = records.repartition(min(len(batch_ids), 64), BATCH_COLUMN, part)
        number = F.col(BATCH_COLUMN) if len(batch_ids) > 1 else batch_ids[0]

        def enter(kept: DataFrame) -> None:
            usable = F.when(~is_all_null(F.struct(*self.schema.names), self.schema), F.col("offset"))
            stored = kept.groupBy(BATCH_COLUMN, "partition").agg(F.count(F.lit(1)).alias("records"), F.countDistinct(usable).alias("usable"))
            taken = plan.groupBy(BATCH_COLUMN, "partition").agg(F.min("start").alias("first_offset"), F.max("stop").alias("last_offset"),
                                                  F.sum("messages").alias("messages"))
            found = lambda name: F.coalesce(name, F.lit(0))
            rows = taken.join(stored, [BATCH_COLUMN, "partition"], "left").select(
                BATCH_COLUMN, "partition", "first_offset", "last_offset", "messages", found("records").alias("records"),
                (F.col("messages") - found("usable")).alias("set_aside"))
            append_parquet(rows, f"{self.state}/ledger", batch_id=number, files=1)

        columns = [*self.schema.names, "timestamp", *([BATCH_COLUMN] if len(batch_ids) > 1 else [])]
        fan_out(records, self.sinks, number, columns=columns, after=enter)

    def ledger(self) -> DataFrame:
        """Per batch and partition: the offsets and number of its messages, the records they added
        to each sink, and how many of the messages hold no usable record."""
        if not exists(self.spark, f"{self.state}/ledger"):
            return self.spark.createDataFrame([], LEDGER)
        rows = self.spark.read.parquet(f"{self.state}/ledger")
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER.fields])

    def _plans(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/plans")

    def _pending(self) -> list[int]:
        """Planned batches that the ledger lacks."""
        if not exists(self.spark, f"{self.state}/plans"):
            return []
        done = {int(v) for v in partition_values(self.spark, f"{self.state}/ledger", BATCH_COLUMN)}
        latest = max(int(v) for v in partition_values(self.spark, f"{self.state}/plans", BATCH_COLUMN))
        plan = self._plans().where(F.col(BATCH_COLUMN) == latest)
        return sorted({r.planned for r in plan.select("planned").distinct().collect()} - done)

    def _plan(self) -> list[int]:
        """Plan batches for all messages that no plan holds; returns their ids."""
        done = [int(v) for v in partition_values(self.spark, f"{self.state}/ledger", BATCH_COLUMN)]
        start = max(done, default=-1) + 1
        planned = BatchHistory(f"{self.state}/delivered", merged_intervals)
        if done:
            # Added once its batches are through; a run that stopped before this adds the same again.
            latest = max(int(v) for v in partition_values(self.spark, f"{self.state}/plans", BATCH_COLUMN))
            planned.add(self._plans().where(F.col(BATCH_COLUMN) == latest).select("partition", "start", "stop"), latest)
        known = planned.read(self.spark)
        fresh = self.messages if known is None else in_intervals(self.messages, known, inside=False)
        numbered = numbered_messages(fresh).withColumn("planned", F.floor(F.col("number") / self.size) + start)
        # One file appears as a whole or not at all.
        append_parquet(offset_intervals(numbered, "planned"), f"{self.state}/plans", batch_id=start, files=1)
        return self._pending()
