"""The publish pipeline: JSON files landing in a directory become one JSON
message per record on a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.functions.records import encode_json
from tidewater.sources.streams import stream_json_lines
from tidewater.sources.topics import write_topic


def publishable(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Each record as one compact JSON message in ``value``: fields in declared
    order, null fields left out (an all-null record is ``{}``)."""
    return encode_json(records, [f.name for f in schema.fields])


def publish(spark: SparkSession, landing_dir: str, schema: T.StructType, topic: str, transport,
            checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None,
            glob: str | None = None, name: str | None = None):
    """Start publishing every record of files arriving in ``landing_dir``.

    Files are JSON lines read with the declared schema; the checkpoint makes
    every file published once across restarts. Returns the started query.
    """
    records = stream_json_lines(spark, landing_dir, schema, max_files_per_trigger, glob)
    return write_topic(publishable(records, schema), topic, transport, checkpoint, trigger, name)
