"""Message topics: subscribe, publish and view as text.

A topic is reached through a transport:

* ``KafkaTransport`` -- Spark's Kafka source and sink (needs the
  ``spark-sql-kafka`` package on the classpath);
* ``TopicFolder`` -- a folder of Parquet files holding envelope rows
  (``key, value, topic, partition, offset, timestamp, timestampType``),
  read and written with Spark's own file source and sink. It keeps the
  envelope shape but is not a broker: it orders nothing by itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import as_text
from tidewater.functions.timefmt import utc_text_trimmed_millis
from tidewater.sources.streams import MAX_FILE_AGE
from tidewater.schemas import ENVELOPE

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


@dataclass(frozen=True)
class KafkaTransport:
    bootstrap_servers: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class TopicFolder:
    """A folder of envelope Parquet files."""

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None


def read_topic(spark: SparkSession, topic: str, transport, starting_offsets: str = "earliest",
               stream: bool = True) -> DataFrame:
    """Envelope rows of one topic, from ``starting_offsets`` on.

    ``stream=False`` reads everything available now as a batch table.
    """
    if isinstance(transport, KafkaTransport):
        reader = spark.readStream if stream else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", transport.bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .options(**transport.options))
        return reader.load().select(*ENVELOPE_COLUMNS)
    if isinstance(transport, TopicFolder):
        if stream:
            reader = spark.readStream.schema(ENVELOPE).option("maxFileAge", MAX_FILE_AGE)
            if transport.max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", transport.max_files_per_trigger)
        else:
            reader = spark.read.schema(ENVELOPE)
        if transport.glob:
            reader = reader.option("pathGlobFilter", transport.glob)
        rows = reader.parquet(transport.path).select(*ENVELOPE_COLUMNS)
        return rows.where(F.col("topic") == F.lit(topic))
    raise TypeError(f"unknown transport {transport!r}")


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """Each (partition, offset) once: exact redeliveries collapse, while a
    producer retry, which got a new offset, stays. One shuffle on the
    position, which spreads evenly however skewed the payload keys are."""
    return envelopes.dropDuplicates(["partition", "offset"])


def envelope_rows(values: DataFrame, topic: str, batch_id: int) -> DataFrame:
    """Envelope rows for a batch of payloads published to a topic folder.

    The partition is the writing task; the offset holds the batch id in its
    high bits and the row's place in the task below, so positions are unique
    and grow from batch to batch. All rows of a batch share one publish time.
    """
    mono = F.monotonically_increasing_id()
    has_key = "key" in values.columns
    return values.select(
        (F.col("key").cast("binary") if has_key else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.shiftright(mono, 33).cast("int").alias("partition"),
        (F.lit(int(batch_id)).cast("long") * F.lit(1 << 33) + F.expr("monotonically_increasing_id() & 8589934591"))
        .alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic(values: DataFrame, topic: str, transport, checkpoint: str, trigger: dict | None = None,
                query_name: str | None = None):
    """Publish the ``value`` column (and ``key`` when present) of a stream to a
    topic, append-only, at least once; a topic folder receives each
    micro-batch once even when the batch is replayed. Returns the started
    query."""
    trigger = trigger or {"availableNow": True}
    if isinstance(transport, KafkaTransport):
        cols = [c for c in ("key", "value") if c in values.columns]
        writer = (values.select(*cols).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", transport.bootstrap_servers)
                  .option("topic", topic).options(**transport.options))
    elif isinstance(transport, TopicFolder):
        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            rows = envelope_rows(batch, topic, batch_id).withColumn("batch_id", F.lit(int(batch_id)))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(transport.path))

        writer = values.writeStream.foreachBatch(publish_batch)
    else:
        raise TypeError(f"unknown transport {transport!r}")
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint).trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def topic_text(envelopes: DataFrame) -> DataFrame:
    """A readable view of a topic: key and value as UTF-8 text (invalid bytes
    become U+FFFD), the topic, and the publish time as UTC text with trimmed
    milliseconds. Works on streams."""
    return envelopes.select(
        "partition",
        "offset",
        as_text("key").alias("key"),
        as_text("value").alias("value"),
        "topic",
        utc_text_trimmed_millis(F.col("timestamp")).alias("timestamp"),
    )
