"""Batch jobs over the person topic.

The topic table holds message envelopes. Unless a job says otherwise, its
*records* are those the ingest pipeline stores: messages of topic
``test-events`` only, each (partition, offset) once, decoded with the person
schema, each record carrying its publish ``timestamp``, ``partition``,
``offset`` and 1-based array ``element``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.messages import is_all_null, message_records
from tidewater.functions.records import as_text, decode_json_column
from tidewater.operators.ranking import first_per_group, number_rows, with_group_extremes
from tidewater.operators.relational import conform, count_by, distinct_rows, mean_by
from tidewater.operators.sequences import max_before
from tidewater.plans.tables import load, table_path
from tidewater.schemas import PERSON, PERSON_FIELDS, STORED_PERSON, STORED_PERSON_FIELDS
from tidewater.sinks import files as sinks
from tidewater.sources.topics import TopicFolder, distinct_messages, read_topic, topic_text
from tidewater.storage import is_single_file, new_run_dir
from tidewater.streaming.ingest import FIRST_RECORD_ORDER, first_record_per_timestamp
from tidewater.streaming.time import windowed_agg, with_lateness

TOPIC = "test-events"
TOPIC_TABLE = "person_topic"

# The two appends of the sink jobs: publish times before this instant, then the rest.
APPEND_SPLIT = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def topic_transport(spark: SparkSession, tables_dir: str) -> TopicFolder:
    """The person topic as a folder transport over the topic table: the
    table's own folder, or, when the table is a single file, the tables
    folder filtered to that file (a file stream reads folders)."""
    path = table_path(tables_dir, TOPIC_TABLE)
    if is_single_file(spark, path):
        return TopicFolder(tables_dir, glob=f"{TOPIC_TABLE}.parquet")
    return TopicFolder(path)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of topic ``test-events``, each (partition, offset) once."""
    return distinct_messages(read_topic(spark, TOPIC, topic_transport(spark, tables_dir), stream=False))


def person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the ingest pipeline stores, with their message position."""
    return message_records(topic_messages(spark, tables_dir), PERSON)


def read_person_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's envelopes from the earliest offset, each (partition, offset) once."""
    return topic_messages(spark, tables_dir)


def decode_person_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope of every topic, copies included, decoded into person
    records with their topic, position, publish time and array element."""
    envelopes = load(spark, tables_dir, TOPIC_TABLE)
    return message_records(envelopes, PERSON, carry=("topic", "partition", "offset", "timestamp"))


def first_person_per_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record of each publish time over the whole topic: lowest id
    (nulls last), then lowest partition, offset and element; ``rank`` is 1."""
    return first_record_per_timestamp(person_records(spark, tables_dir), PERSON_FIELDS)


def number_people_per_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record numbered 1..n within its publish time, by id (nulls last),
    partition, offset and element. Numbered in range slices, so a publish
    time holding a large share of all records is spread over many tasks."""
    ranked = number_rows(person_records(spark, tables_dir), ["timestamp"], FIRST_RECORD_ORDER, "rank",
                         spread=True)
    return ranked.select(*PERSON_FIELDS, "timestamp", "partition", "offset", "element", "rank")


def first_person_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record (same order as per publish time) of each UTC hour."""
    records = person_records(spark, tables_dir).withColumn("hour", F.window("timestamp", "1 hour").start)
    firsts = first_per_group(records, ["hour"], FIRST_RECORD_ORDER, keep=PERSON_FIELDS)
    return firsts.select("hour", *PERSON_FIELDS)


def mean_salary_per_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-null salary and record count per publish time."""
    return mean_by(person_records(spark, tables_dir), ["timestamp"], "salary", "avg_salary", "records")


def salary_extremes_per_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest non-null salary per publish time."""
    records = person_records(spark, tables_dir)
    return records.groupBy("timestamp").agg(F.max("salary").alias("max_salary"),
                                            F.min("salary").alias("min_salary"))


def salary_extremes_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the highest and lowest salary of its publish time."""
    records = person_records(spark, tables_dir).select(*STORED_PERSON_FIELDS)
    return with_group_extremes(records, ["timestamp"], "salary", "max_salary", "min_salary")


def distinct_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct person record once, so that retries and repeated records
    do not count twice downstream. Null equals null; text compares exactly."""
    return distinct_rows(person_records(spark, tables_dir), *PERSON_FIELDS)


def person_changes_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A change feed of each person: the first record of an id (``change`` is
    ``insert``) and every record that differs from the one before it
    (``update``), by publish time, then position. Null equals null; text compares exactly.

    Records are compared within an hour of their id; the first of an hour is compared
    with the last of the id's hour before, so an id with a large share of
    all records is spread over many tasks."""
    position = ["timestamp", "partition", "offset", "element"]
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    records = person_records(spark, tables_dir).where(F.col("id").isNotNull()).withColumn("_hour", hour)
    records = records.withColumn("_now", F.struct(*[c for c in PERSON_FIELDS if c != "id"]))
    lasts = records.groupBy("id", "_hour").agg(F.max_by("_now", F.struct(*position)).alias("_last"))
    carried = F.lag("_last").over(Window.partitionBy("id").orderBy("_hour"))
    lasts = lasts.select("id", "_hour", carried.alias("_carried"))
    directly_before = F.lag("_now").over(Window.partitionBy("id", "_hour").orderBy(*position))
    before = records.withColumn("_before", directly_before).join(lasts, ["id", "_hour"])
    before = before.withColumn("_before", F.coalesce("_before", "_carried"))
    changed = before.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_now")))
    change = F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change")
    return changed.select(*PERSON_FIELDS, *position, change)


def people_by_birth_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per birth year and month; null is a value of its own."""
    return count_by(person_records(spark, tables_dir), "dob_year", "dob_month", name="records")


def hourly_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct non-null person ids per UTC hour of publish time,
    under a 10-minute lateness bound on the publish time."""
    records = with_lateness(person_records(spark, tables_dir), "timestamp", "10 minutes")
    return windowed_agg(records, "timestamp", "1 hour", None, [],
                        F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("people"))


def mean_salary_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and mean non-null salary in 10-minute windows sliding every 5."""
    return windowed_agg(person_records(spark, tables_dir), "timestamp", "10 minutes", "5 minutes", [],
                        F.count(F.lit(1)).alias("records"), F.avg("salary").cast("double").alias("avg_salary"))


def approx_distinct_people_per_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """An estimate (HyperLogLog++) of distinct non-null person ids per UTC hour."""
    agg = windowed_agg(person_records(spark, tables_dir), "timestamp", "1 hour", None, [],
                       F.approx_count_distinct("id", rsd).cast("double").alias("people_estimate"))
    return agg.select(F.col("window_start").alias("hour"), "people_estimate")


def approx_salary_median_per_hour(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """An estimated median salary per UTC hour (rank error at most n / accuracy);
    hours without salaries give no row."""
    salaried = person_records(spark, tables_dir).where(F.col("salary").isNotNull())
    agg = windowed_agg(salaried, "timestamp", "1 hour", None, [],
                       F.percentile_approx("salary", 0.5, accuracy).cast("int").alias("median_estimate"))
    return agg.select(F.col("window_start").alias("hour"), "median_estimate")


def messages_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, publish-time range and
    messages without a value."""
    raw = read_topic(spark, TOPIC, topic_transport(spark, tables_dir), stream=False)
    slim = raw.select("partition", "offset", "timestamp", F.col("value").isNull().alias("_null"))
    return distinct_messages(slim).groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("_null"), 1)).alias("null_values"),
    )


def late_messages(spark: SparkSession, tables_dir: str, delay_ms: int = 600_000,
                  block_size: int = 1 << 20) -> DataFrame:
    """Messages whose publish time is more than ``delay_ms`` behind the latest
    publish time of earlier offsets of their partition."""
    raw = read_topic(spark, TOPIC, topic_transport(spark, tables_dir), stream=False)
    slim = distinct_messages(raw.select("partition", "offset", "timestamp"))
    seen = max_before(slim, ["partition"], "offset", "timestamp", name="max_seen", block_size=block_size)
    lag = F.unix_millis("max_seen") - F.unix_millis("timestamp")
    return (seen.withColumn("lag_ms", lag).where(F.col("lag_ms") > delay_ms)
            .select("partition", "offset", "timestamp", "max_seen", "lag_ms"))


def late_share_per_partition_hour(spark: SparkSession, tables_dir: str, delay_ms: int = 600_000,
                                  block_size: int = 1 << 20) -> DataFrame:
    """Per topic partition and UTC hour of publish time: messages, how many
    arrive more than ``delay_ms`` behind the latest publish time already seen
    in their partition, their share, and the largest such lag -- the figures
    that size a watermark delay."""
    raw = read_topic(spark, TOPIC, topic_transport(spark, tables_dir), stream=False)
    slim = distinct_messages(raw.select("partition", "offset", "timestamp"))
    seen = max_before(slim, ["partition"], "offset", "timestamp", name="max_seen", block_size=block_size)
    lag = F.unix_millis("max_seen") - F.unix_millis("timestamp")
    flagged = seen.select("partition", F.window("timestamp", "1 hour").start.alias("hour"),
                          F.when(lag > delay_ms, lag).alias("_late_lag"))
    counts = flagged.groupBy("partition", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_late_lag").alias("late"),
        F.max("_late_lag").alias("max_lag_ms"),
    )
    return counts.select("partition", "hour", "messages", "late",
                         (F.col("late") / F.col("messages")).alias("late_share"), "max_lag_ms")


def topic_text_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as readable text, under a 10-minute lateness bound that drops
    nothing, since nothing stateful follows."""
    envelopes = with_lateness(topic_messages(spark, tables_dir), "timestamp", "10 minutes")
    return topic_text(envelopes)


def quarantine_reason(value, records, schema=PERSON):
    """Why a payload yields no usable record, or null when it yields one;
    ``records`` is the payload's decoded array."""
    text = as_text(value)
    return (
        F.when(value.isNull(), "null")
        .when(text.rlike(r"^\s*$"), "blank")
        .when(records.isNull(), "invalid")
        .when(F.size(records) == 0, "empty_array")
        .when(F.forall(records, lambda r: is_all_null(r, schema)), "no_fields")
    )


def flag_payloads(messages: DataFrame, carry=("partition", "offset", "timestamp")) -> DataFrame:
    """Every message with its quarantine ``reason`` (null when it yields a
    usable record), its value as text and the ``carry`` columns. Each payload
    is parsed once: the reason comes out of a generator, so a filter on it
    stays above the parse instead of being pushed down with a second copy."""
    carry = list(carry)
    decoded = messages.select(*carry, "value", decode_json_column("value", PERSON).alias("_recs"))
    reason = F.explode_outer(F.array(quarantine_reason(F.col("value"), F.col("_recs"))))
    return decoded.select(*carry, as_text("value").alias("value"), reason.alias("reason"))


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside the messages that yield no usable person record, with the
    reason, in a folder of their own; returns the folder's rows."""
    out_dir = out_dir or f"{new_run_dir(spark, 'quarantine')}/messages"
    flagged = flag_payloads(topic_messages(spark, tables_dir))
    sinks.append_parquet(flagged.where(F.col("reason").isNotNull()), out_dir)
    return spark.read.parquet(out_dir)


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages set aside per UTC hour of publish time and reason, to alert on
    producer faults."""
    flagged = flag_payloads(topic_messages(spark, tables_dir)).where(F.col("reason").isNotNull())
    hourly = flagged.withColumn("hour", F.window("timestamp", "1 hour").start)
    return count_by(hourly, "hour", "reason", name="messages")


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that payloads really carry, to show what the person schema drops or nulls: per
    top-level field name and value type, the records that have it and when the first and last were published.

    ``int`` is a whole number of 32 bits; other numbers are ``number``. If a record repeats a name, its last value counts."""
    decodable = decode_json_column("value", PERSON).isNotNull()
    messages = topic_messages(spark, tables_dir).where(decodable)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = as_text("value")
    alone, many = F.from_json(text, "map<string,variant>", strict), F.from_json(text, "array<map<string,variant>>", strict)
    objects = F.when(text.rlike(r"^\s*\["), many).otherwise(F.array(alone))

    def last_values(fields):
        names, backward = F.map_keys(fields), F.reverse(F.map_keys(fields))
        value = lambda name: F.element_at(F.map_values(fields), (-F.array_position(backward, name)).cast("int"))
        return F.transform(F.array_distinct(names), lambda name: F.struct(name.alias("field"), value(name).alias("value")))

    fields = messages.select("timestamp", F.explode(objects).alias("_o")).select("timestamp", F.explode(last_values(F.col("_o"))).alias("_f"))
    value = F.col("_f.value")
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}
    type_ = F.when(value.isNull(), "null").when((kind == "BIGINT") & F.try_variant_get(value, "$", "int").isNotNull(), "int")
    for written, name in names.items():
        type_ = type_.when(kind == written, name)
    return fields.groupBy(F.col("_f.field").alias("field"), type_.otherwise("number").alias("type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def delivery_quality_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: envelope rows read, distinct messages (positions),
    exact redeliveries (rows beyond one per position), and producer retries:
    messages whose key and value repeat those of another message of the same
    partition, among messages that yield a usable record.

    One scan: copies are counted while positions are deduplicated, then
    messages are grouped by (partition, key, value) -- combined map-side, so
    a payload repeated everywhere costs one row per task -- and summed per
    partition."""
    raw = read_topic(spark, TOPIC, topic_transport(spark, tables_dir), stream=False)
    positions = raw.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("timestamp").alias("timestamp"),
        F.first("key").alias("key"), F.first("value").alias("value"))
    flagged = flag_payloads(positions, carry=("partition", "offset", "timestamp", "key", "_copies"))
    same = flagged.groupBy("partition", "key", "value", F.col("reason").isNull().alias("_usable")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_copies").alias("_rows"))
    per_partition = same.groupBy("partition").agg(
        F.sum("_rows").alias("envelopes"),
        F.sum("_n").alias("messages"),
        F.sum(F.when(F.col("_usable"), F.col("_n") - 1).otherwise(0)).alias("retried"),
    )
    return per_partition.select(
        "partition", F.col("envelopes").cast("bigint").alias("envelopes"), F.col("messages").cast("bigint"),
        (F.col("envelopes") - F.col("messages")).cast("bigint").alias("redelivered"),
        F.col("retried").cast("bigint").alias("retried"))


def conform_people_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored person rows viewed as the person record type (by name, checked)."""
    return conform(person_records(spark, tables_dir), PERSON)


def _two_appends(spark: SparkSession, tables_dir: str):
    stored = person_records(spark, tables_dir).select(*STORED_PERSON_FIELDS)
    early = F.col("timestamp") < F.lit(APPEND_SPLIT)
    return stored.where(early), stored.where(~early)


def append_people_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored person rows appended to one Parquet folder in two appends."""
    path = f"{new_run_dir(spark, 'people-parquet')}/people"
    for part in _two_appends(spark, tables_dir):
        sinks.append_parquet(part, path)
    return sinks.read_folder(spark, "parquet", path, STORED_PERSON)


def append_people_json(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """Stored person rows appended to one JSON-lines folder in two appends of
    ``files`` files each."""
    path = f"{new_run_dir(spark, 'people-json')}/people"
    for part in _two_appends(spark, tables_dir):
        sinks.append_json(part, path, files=files)
    return sinks.read_folder(spark, "json", path, STORED_PERSON)


def append_people_csv(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """Stored person rows appended to one headerless CSV folder in two appends."""
    path = f"{new_run_dir(spark, 'people-csv')}/people"
    for part in _two_appends(spark, tables_dir):
        sinks.append_csv(part, path, sep=",", header=False, files=files)
    return sinks.read_folder(spark, "csv", path, STORED_PERSON)


def append_people_lake(spark: SparkSession, tables_dir: str, fmt: str | None = None) -> DataFrame:
    """Stored person rows appended to one lake table path in two commits."""
    fmt = sinks.lake_format(spark, fmt)
    path = f"{new_run_dir(spark, 'people-lake')}/people"
    for part in _two_appends(spark, tables_dir):
        sinks.append_lake(part, path, fmt)
    return sinks.read_folder(spark, fmt, path, STORED_PERSON)


def append_people_table(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Stored person rows appended to a named catalog table: created by the
    first append, appended to by the second."""
    run = new_run_dir(spark, "people-table")
    name = name or f"people_{run.rsplit('-', 1)[-1]}"
    for part in _two_appends(spark, tables_dir):
        sinks.append_table(part, name, "parquet", path=f"{run}/{name}")
    return spark.table(name).select(*STORED_PERSON_FIELDS)


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
MESSAGES_PER_PARTITION_REFERENCE_SQL = """
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM person_topic WHERE topic = 'test-events')
GROUP BY "partition"
"""
LATE_MESSAGES_REFERENCE_SQL = """
SELECT "partition", "offset", "timestamp", max_seen,
       epoch_ms(max_seen) - epoch_ms("timestamp") AS lag_ms
FROM (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp"
        FROM person_topic WHERE topic = 'test-events'))
WHERE epoch_ms(max_seen) - epoch_ms("timestamp") > 600000
"""
TOPIC_ENVELOPES_REFERENCE_SQL = """
SELECT DISTINCT ON ("partition", "offset") * FROM person_topic WHERE topic = 'test-events'
"""
