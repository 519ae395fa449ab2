"""Streaming jobs of the person pipeline: publish, ingest, report, sliding
counts and the keyed table of current records.

Each job runs a checkpointed streaming query over everything available
(``availableNow``) and returns what it stored, read back. Every query gets
its own checkpoint under the run folder; passing the same run folder again
resumes from that checkpoint.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.messages import message_records
from tidewater.functions.records import as_text
from tidewater.operators.relational import cached
from tidewater.plans.people import TOPIC, topic_transport
from tidewater.schemas import PERSON, PERSON_FIELDS, PERSON_FILE, STORED_PERSON, STORED_PERSON_FIELDS
from tidewater.sinks.compaction import DailyFiles
from tidewater.sinks.fanout import Sink, standard_sinks
from tidewater.sinks.files import delta_configured, lake_format
from tidewater.sinks.repair import SinkRepair
from tidewater.sources.layouts import read_json_files
from tidewater.sources.streams import stream_json_lines
from tidewater.sources.topics import KafkaTransport, TopicFolder, distinct_messages, read_topic
from tidewater.storage import new_run_dir
from tidewater.streaming.bounded import BoundedIngest
from tidewater.streaming.changelog import Changelog
from tidewater.streaming.ingest import folder_report, fresh_messages, ingest
from tidewater.streaming.offsets import DeliveredOffsets
from tidewater.streaming.publish import publish
from tidewater.streaming.runner import for_each_batch, run_to_end, start
from tidewater.streaming.time import sliding_count, with_lateness
from tidewater.streaming.upsert import KeyedTable, merge_batch_into_delta

SLIDING_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("count", T.LongType()),
])

# Newest record first: greatest publish time, then greatest position.
LATEST_ORDER = [("timestamp", "desc"), ("partition", "desc"), ("offset", "desc"), ("element", "desc")]


def delivers_copies(transport) -> bool:
    """Whether a transport can deliver one position twice: a topic folder can
    hold copies, in one batch or many; Spark's Kafka source reads each offset once."""
    return not isinstance(transport, KafkaTransport)


def run_ingest(spark: SparkSession, transport, run_dir: str, lake_fmt: str | None = None,
               report=None, trigger: dict | None = None) -> list[Sink]:
    """Run the ingest pipeline over ``transport`` until its input is drained;
    returns its sinks (lake, JSON, CSV, Parquet)."""
    sinks = standard_sinks(f"{run_dir}/sinks", lake_format(spark, lake_fmt))
    envelopes = read_topic(spark, TOPIC, transport)
    offsets = f"{run_dir}/state/offsets" if delivers_copies(transport) else None
    query = ingest(envelopes, PERSON, sinks, f"{run_dir}/checkpoints/ingest", offsets,
                   report=report, trigger=trigger, deduplicate=delivers_copies(transport))
    run_to_end(query)
    return sinks


def stored_rows(spark: SparkSession, sink: Sink) -> DataFrame:
    """The person rows a sink holds."""
    return sink.read(spark, STORED_PERSON)


def sink_totals(spark: SparkSession, sinks: list[Sink]) -> DataFrame:
    """Per sink: stored rows and the sums of non-null ids and salaries."""
    parts = []
    for sink in sinks:
        rows = stored_rows(spark, sink)
        parts.append(rows.agg(
            F.lit(sink.kind).alias("sink"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("id").cast("bigint")).alias("id_sum"),
            F.sum(F.col("salary").cast("bigint")).alias("salary_sum"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_person_topic(spark: SparkSession, tables_dir: str, lake_fmt: str | None = None,
                        trigger: dict | None = None, run_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the person topic into the four sinks, storing the first record
    per publish time of each batch under ``report`` in the run folder; returns the lake table's rows. By default
    the query drains what is available and stops; with a processing-time
    ``trigger`` (for example ``{"processingTime": "1 second"}``) it keeps
    consuming until stopped. ``max_files_per_trigger`` bounds a micro-batch of a
    topic stored as several files. Passing the ``run_dir`` of an earlier run resumes
    it from its checkpoint."""
    run = run_dir or new_run_dir(spark, "ingest")
    transport = topic_transport(spark, tables_dir)
    if max_files_per_trigger:
        transport = replace(transport, max_files_per_trigger=max_files_per_trigger)
    sinks = run_ingest(spark, transport, run, lake_fmt, report=folder_report(f"{run}/report", PERSON_FIELDS), trigger=trigger)
    return stored_rows(spark, sinks[0])


def bounded_ingest(spark: SparkSession, transport, run_dir: str, size: int = 100_000,
                   lake_fmt: str | None = None) -> BoundedIngest:
    """The ingest of a topic's backlog with at most ``size`` messages of each partition per batch."""
    sinks = standard_sinks(f"{run_dir}/sinks", lake_format(spark, lake_fmt))
    return BoundedIngest(read_topic(spark, TOPIC, transport, stream=False), PERSON, sinks, f"{run_dir}/state", size)


def ingest_in_bounded_batches(spark: SparkSession, tables_dir: str, size: int = 2000,
                              run_dir: str | None = None) -> DataFrame:
    """Consume the topic's backlog into the four sinks in batches of at most
    ``size`` messages of each partition. Returns the ledger: what each batch
    read, stored and set aside. An earlier ``run_dir`` continues that run."""
    job = bounded_ingest(spark, topic_transport(spark, tables_dir), run_dir or new_run_dir(spark, "bounded"), size)
    job.run()
    return job.ledger()


def compact_landed_people(spark: SparkSession, tables_dir: str, appends: int = 4,
                          rows_per_file: int = 5_000_000) -> DataFrame:
    """Land the topic's person rows in ``appends`` batches, in offset order, and
    compact them by UTC day after every second batch and the last. Returns the compacted rows."""
    run = new_run_dir(spark, "compact")
    messages = read_topic(spark, TOPIC, topic_transport(spark, tables_dir), stream=False)
    longest = messages.groupBy("partition").agg(F.countDistinct("offset").alias("n")).agg(F.max("n")).first()[0]
    landing = Sink("parquet", f"{run}/landing")
    days = DailyFiles(landing.path, f"{run}/days", rows_per_file=rows_per_file)

    def compact_every_second(batch_id: int) -> None:
        if batch_id % 2:
            days.compact(spark)

    BoundedIngest(messages, PERSON, [landing], f"{run}/state", -(-(longest or 1) // appends)).run(compact_every_second)
    days.compact(spark)
    return days.read(spark).select(*STORED_PERSON_FIELDS, "day")


def repair_person_sinks(spark: SparkSession, transport, sinks: list[Sink]) -> DataFrame:
    """Bring ``sinks`` that lost or repeated rows after crashes back to the person rows
    of the topic. Returns what was missing and surplus per sink and UTC day."""
    messages = distinct_messages(read_topic(spark, TOPIC, transport, stream=False))
    people = message_records(messages, PERSON).select(*STORED_PERSON_FIELDS)
    return SinkRepair(people, STORED_PERSON, new_run_dir(spark, "repair")).run(sinks)


def recover_person_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every person record of the files in ``landing_dir``, whatever their layout,
    so records in arrays, pretty-printed records and split names are not lost."""
    return read_json_files(spark, landing_dir, PERSON_FILE)


def per_batch_timestamp_report(spark: SparkSession, tables_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The ingest pipeline's per-batch report, stored: for each micro-batch
    and publish time, the first record (lowest id, nulls last, then position)
    with ``rank`` 1. With ``max_files_per_trigger`` a topic stored as several
    files is read that many files per micro-batch."""
    run = new_run_dir(spark, "report")
    transport = topic_transport(spark, tables_dir)
    if max_files_per_trigger:
        transport = replace(transport, max_files_per_trigger=max_files_per_trigger)
    run_ingest(spark, transport, run, "parquet", report=folder_report(f"{run}/report", PERSON_FIELDS))
    return spark.read.parquet(f"{run}/report").select("batch_id", "timestamp", *PERSON_FIELDS, "rank")


def sliding_counts(spark: SparkSession, transport, run_dir: str, size: str = "10 minutes",
                   slide: str = "5 minutes", lateness: str = "10 minutes",
                   trigger: dict | None = None) -> DataFrame:
    """Messages per exact payload text in sliding event-time windows, run
    incrementally in update mode; messages behind the watermark are dropped
    from their windows. Returns the current counts."""
    envelopes = read_topic(spark, TOPIC, transport)
    timed = with_lateness(envelopes.select("partition", "offset", "timestamp",
                                           as_text("value").alias("value")), "timestamp", lateness)
    # Copies of a message share its publish time, so the watermark bounds this state.
    once = timed.dropDuplicatesWithinWatermark(["partition", "offset"])
    counts = sliding_count(once, "timestamp", ["value"], size, slide)
    changes = Changelog(f"{run_dir}/counts", ["window_start", "window_end", "value"])
    run_to_end(for_each_batch(counts, changes.write, f"{run_dir}/checkpoint", trigger=trigger, mode="update"))
    return changes.current(spark, SLIDING_COUNT_SCHEMA)


def sliding_person_counts(spark: SparkSession, tables_dir: str, trigger: dict | None = None,
                          run_dir: str | None = None) -> DataFrame:
    """Sliding 10-minute counts per payload text over the whole topic in one
    batch; an earlier ``run_dir`` resumes that run."""
    return sliding_counts(spark, topic_transport(spark, tables_dir), run_dir or new_run_dir(spark, "sliding"),
                          trigger=trigger)


def latest_records(spark: SparkSession, transport, run_dir: str, fmt: str | None = None,
                   trigger: dict | None = None) -> DataFrame:
    """Keep the current record of each person id, merged per micro-batch: the
    newest publish time wins (then the later position), so a late message
    never replaces a newer record. Returns the table.

    With Delta (``fmt="delta"``, or configured in the session) each batch is a
    ``MERGE INTO`` that touches only changed keys; otherwise each batch rewrites
    the buckets of ids it holds."""
    table = f"{run_dir}/people"
    people = KeyedTable(table, ["id"], LATEST_ORDER)
    offsets = DeliveredOffsets(f"{run_dir}/state/offsets") if delivers_copies(transport) else None
    use_delta = fmt == "delta" or (fmt is None and delta_configured(spark))

    def merge(batch: DataFrame, batch_id: int) -> None:
        delivered = offsets.before(batch.sparkSession, batch_id) if offsets else None
        records = message_records(fresh_messages(batch, delivered, delivers_copies(transport)),
                                  PERSON).where(F.col("id").isNotNull())
        with cached(records) as kept:
            if use_delta:
                merge_batch_into_delta(kept, table, ["id"], LATEST_ORDER)
            else:
                people.merge(kept, batch_id)
            if offsets:
                offsets.record(batch, batch_id)

    run_to_end(for_each_batch(read_topic(spark, TOPIC, transport), merge, f"{run_dir}/checkpoint",
                              trigger=trigger))
    if use_delta:
        return spark.read.format("delta").load(table).select(*STORED_PERSON_FIELDS)
    current = people.read(spark)
    if current is None:
        return spark.createDataFrame([], STORED_PERSON)
    return current.select(*STORED_PERSON_FIELDS)


def latest_record_per_person(spark: SparkSession, tables_dir: str, trigger: dict | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """The current record of every person id over the whole topic; an earlier
    ``run_dir`` resumes that run."""
    return latest_records(spark, topic_transport(spark, tables_dir), run_dir or new_run_dir(spark, "latest"),
                          trigger=trigger)


def publish_drops(spark: SparkSession, landing_dir: str, topic_dir: str, run_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish every record of the person files in ``landing_dir`` to the
    person topic held in ``topic_dir``; returns the published messages as text."""
    run_to_end(publish(spark, landing_dir, PERSON, TOPIC, TopicFolder(topic_dir), f"{run_dir}/checkpoint",
                       max_files_per_trigger=max_files_per_trigger))
    topic = read_topic(spark, TOPIC, TopicFolder(topic_dir), stream=False)
    return topic.select(as_text("value").alias("value"))


def stream_person_json_lines(spark: SparkSession, landing_dir: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read person JSON-lines files as they arrive, each file once even after
    a restart, into a Parquet folder; returns the typed records."""
    run = run_dir or new_run_dir(spark, "drops-stream")
    records = stream_json_lines(spark, landing_dir, PERSON, max_files_per_trigger)
    run_to_end(start(records, "parquet", f"{run}/people", f"{run}/checkpoint"))
    return spark.read.schema(PERSON).parquet(f"{run}/people").select(*PERSON_FIELDS)
