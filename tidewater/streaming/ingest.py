"""The ingest pipeline: topic messages to typed rows in every sink.

Per micro-batch:

1. drop messages that earlier batches delivered, then keep each (partition,
   offset) once, so redelivered copies count once while producer retries (new
   offsets) stay;
2. decode every payload into records that carry the publish time;
3. keep the batch in memory, write it to every sink in order under the batch
   id (a replayed batch replaces its own output), run the report apart from
   the sinks, and record the batch's offsets;
4. release the batch.

Late messages are kept: nothing stateful follows the lateness bound.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.messages import message_records
from tidewater.operators.ranking import first_per_group
from tidewater.sinks.fanout import Sink, fan_out
from tidewater.sinks.files import append_parquet
from tidewater.sources.topics import distinct_messages
from tidewater.streaming.offsets import DeliveredOffsets, in_intervals
from tidewater.streaming.runner import for_each_batch
from tidewater.streaming.time import with_lateness

log = logging.getLogger(__name__)

# The report's order inside one publish time: lowest id (nulls last), then position.
FIRST_RECORD_ORDER = [("id", "asc_nulls_last"), ("partition", "asc"), ("offset", "asc"), ("element", "asc")]

Report = Callable[[DataFrame, int], None]


def first_record_per_timestamp(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The first record of each publish time, with ``rank`` 1."""
    firsts = first_per_group(records, ["timestamp"], FIRST_RECORD_ORDER, keep=list(fields))
    return firsts.select(*fields, "timestamp", F.lit(1).cast("int").alias("rank"))


def print_report(fields: Sequence[str], rows: int = 20) -> Report:
    """A report that prints the first record per publish time of each batch."""

    def report(records: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}: first record per publish time")
        first_record_per_timestamp(records, fields).orderBy("timestamp").show(rows, truncate=False)

    return report


def folder_report(path: str, fields: Sequence[str]) -> Report:
    """A report that stores the first record per publish time of each batch
    in a folder, under the batch id."""

    def report(records: DataFrame, batch_id: int) -> None:
        append_parquet(first_record_per_timestamp(records, fields), path, batch_id=batch_id)

    return report


def fresh_messages(batch: DataFrame, delivered: DataFrame | None, deduplicate: bool = True) -> DataFrame:
    """Messages of a batch outside the intervals that earlier batches delivered, each once.

    ``deduplicate=False`` skips the shuffle that collapses copies within the
    batch, for sources that deliver each position once (Spark's Kafka source
    reads every offset once per checkpoint)."""
    if delivered is not None:
        batch = in_intervals(batch, delivered, inside=False)
    return distinct_messages(batch) if deduplicate else batch


def ingest_batch_function(schema: T.StructType, sinks: Sequence[Sink], offsets: DeliveredOffsets | None,
                          report: Report | None = None,
                          level: StorageLevel = StorageLevel.MEMORY_AND_DISK, deduplicate: bool = True):
    """The per-batch logic of the ingest pipeline (usable on a batch table too).

    ``offsets`` guards against copies reaching a later batch."""
    fields = [f.name for f in schema.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivered = offsets.before(spark, batch_id) if offsets else None
        records = message_records(fresh_messages(batch, delivered, deduplicate), schema)

        def after(kept: DataFrame) -> None:
            if report:
                report(kept, batch_id)
            if offsets:
                offsets.record(batch, batch_id)

        fan_out(records, sinks, batch_id, columns=[*fields, "timestamp"], level=level, after=after)

    return process


def ingest(envelopes: DataFrame, schema: T.StructType, sinks: Sequence[Sink], checkpoint: str,
           offsets_path: str | None, report: Report | None = None, trigger: dict | None = None,
           lateness: str = "10 minutes", name: str | None = None, deduplicate: bool = True):
    """Start the ingest pipeline on a stream of envelope rows of one topic.

    ``checkpoint`` and ``offsets_path`` belong to this query alone; the sinks'
    batch partitions are tied to its batch ids. ``offsets_path`` remembers
    delivered offsets there, for sources that may deliver a message again. Returns the started query.
    """
    timed = with_lateness(envelopes, "timestamp", lateness)
    offsets = DeliveredOffsets(offsets_path) if offsets_path else None
    fn = ingest_batch_function(schema, sinks, offsets, report, deduplicate=deduplicate)
    return for_each_batch(timed, fn, checkpoint, trigger=trigger, mode="update", name=name)
