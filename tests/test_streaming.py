import datetime as dt
import json
import os
import re
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidewater.plans import people_streams
from tidewater.plans.people import person_records
from tidewater.plans.tables import load
from tidewater.plans.text import stream_word_count
from tidewater.schemas import ENVELOPE, PERSON, PERSON_FIELDS
from tidewater.sinks.fanout import Sink, standard_sinks
from tidewater.sources.streams import stream_text
from tidewater.sources.topics import TopicFolder, read_topic
from tidewater.storage import local_path
from tidewater.streaming.ingest import folder_report, ingest
from tidewater.streaming.runner import run_to_end
from tidewater.streaming.bounded import BoundedIngest

from decoding import decode

UTC = dt.timezone.utc


def envelope(partition, offset, when, payload, topic="test-events"):
    value = None if payload is None else payload.encode("utf-8")
    return (None, value, topic, partition, offset, when, 0)


def feed(spark, topic_dir, part, rows, seconds):
    """Make one file of envelope rows arrive in the topic folder."""
    target = f"{topic_dir}/part={part}"
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(target)
    local = local_path(target)
    for root, _dirs, files in os.walk(local):
        for f in files:
            os.utime(os.path.join(root, f), (seconds, seconds))


def person(i, name="p", salary=1):
    return json.dumps({"id": i, "name": name, "salary": salary})


def test_late_row_is_stored_by_ingest_but_dropped_by_sliding_counts(spark, scratch):
    # Publish times made up for the test: the last message is two hours late.
    times = [dt.datetime(2026, 3, 1, h, m, tzinfo=UTC) for h, m in [(12, 0), (13, 0), (13, 1), (11, 0)]]
    topic = f"{scratch}/topic"
    for i, t in enumerate(times):
        feed(spark, topic, i, [envelope(0, i, t, person(i))], 1_000 + i)
    transport = TopicFolder(topic, max_files_per_trigger=1)
    sinks = people_streams.run_ingest(spark, transport, f"{scratch}/ingest", "parquet")
    for sink in sinks:
        assert sorted(r.id for r in people_streams.stored_rows(spark, sink).collect()) == [0, 1, 2, 3]
    counts = people_streams.sliding_counts(spark, transport, f"{scratch}/sliding")
    starts = sorted(r.window_start.replace(tzinfo=None) for r in counts.collect())
    assert dt.datetime(2026, 3, 1, 10, 55) not in starts
    assert dt.datetime(2026, 3, 1, 11, 55) in starts
    assert counts.count() == 6


def test_restarted_ingest_equals_one_run_and_counts_copies_once(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    # Messages made up for the test: an exact copy, a copy in a later batch,
    # a producer retry under a new offset, malformed and empty payloads.
    parts = [
        [envelope(0, 0, t0, person(1)), envelope(1, 0, t0, "[" + person(2) + "," + person(3) + "]"),
         envelope(0, 1, t0, "oops")],
        [envelope(0, 2, t0, person(4)), envelope(0, 2, t0, person(4)), envelope(1, 0, t0, "[" + person(2) + "]"),
         envelope(0, 3, t0, person(4))],
        [envelope(1, 1, t0, "{}"), envelope(0, 4, t0, None), envelope(0, 5, t0, person(5), "other-topic")],
    ]
    topic, run = f"{scratch}/topic", f"{scratch}/run"
    for i, rows in enumerate(parts):
        feed(spark, topic, i, rows, 1_000 + i)
        sinks = people_streams.run_ingest(spark, TopicFolder(topic), run, "parquet")
    expected = sorted([1, 2, 3, 4, 4, None], key=repr)
    for sink in sinks:
        assert sorted((r.id for r in people_streams.stored_rows(spark, sink).collect()), key=repr) == expected


def test_latest_record_is_not_replaced_by_a_late_message(spark, scratch):
    t1 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    t2 = dt.datetime(2026, 3, 1, 13, 0, tzinfo=UTC)
    topic = f"{scratch}/topic"
    feed(spark, topic, 0, [envelope(0, 0, t2, person(7, "new")), envelope(0, 1, t1, person(8, "only"))], 1_000)
    feed(spark, topic, 1, [envelope(0, 2, t1, person(7, "late")), envelope(0, 3, t2, person(8, "newer"))], 1_001)
    table = people_streams.latest_records(spark, TopicFolder(topic, max_files_per_trigger=1), f"{scratch}/run")
    assert {r.id: r.name for r in table.collect()} == {7: "new", 8: "newer"}


# Drop-file lines made up for the test: JSON lines, an array written over
# several lines, a byte-order-marked line, blank lines and a renamed field.
DROP_LINES = [
    '{"id":1,"name":"a b","dob_year":1970,"dob_month":12,"gender":"f","salary":5},',
    "[",
    '  {"id":2,',
    '   "name":"c"}',
    "]",
    "",
    "   ",
    '﻿{"id":3}',
    '[{"id":4},null]',
    '{"firstname":"z","id":5,"salary":99999999999}',
    "oops",
]


def line_records(line):
    if line.strip(" \t\r\n") == "":
        return []
    return decode(line) or [(None,) * 6]


def test_publish_then_ingest_round_trip(spark, scratch):
    landing = local_path(f"{scratch}/landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "drop-1.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(DROP_LINES) + "\n")
    run = f"{scratch}/run"
    published = people_streams.publish_drops(spark, landing, f"{run}/topic", f"{run}/publish")
    values = sorted(r.value for r in published.collect())
    assert "{}" in values and '{"id":1,"name":"a b","dob_year":1970,"dob_month":12,"gender":"f","salary":5}' in values
    expected = sorted((rec for line in DROP_LINES for rec in line_records(line)), key=repr)
    assert len(values) == len(expected)
    sinks = people_streams.run_ingest(spark, TopicFolder(f"{run}/topic"), f"{run}/ingest", "parquet")
    for sink in sinks:
        stored = people_streams.stored_rows(spark, sink).collect()
        assert sorted((tuple(r[c] for c in PERSON_FIELDS) for r in stored), key=repr) == expected
    again = people_streams.publish_drops(spark, landing, f"{run}/topic", f"{run}/publish")
    assert again.count() == len(expected)


def test_streamed_word_count_continues_after_restart(spark, scratch):
    landing = local_path(f"{scratch}/texts")
    os.makedirs(landing)
    run = f"{scratch}/run"
    with open(os.path.join(landing, "a.txt"), "w", encoding="utf-8") as f:
        f.write("x y  x\n\n")
    first = {r.word: r["count"] for r in stream_word_count(spark, landing, run_dir=run).collect()}
    assert first == {"x": 2, "y": 1}
    with open(os.path.join(landing, "b.txt"), "w", encoding="utf-8") as f:
        f.write("y z\n")
    second = {r.word: r["count"] for r in stream_word_count(spark, landing, run_dir=run).collect()}
    assert second == {"x": 2, "y": 2, "z": 1}


def test_word_count_keeps_no_state_files_and_counts_a_replayed_batch_once(spark, scratch):
    landing, run = local_path(f"{scratch}/texts"), local_path(f"{scratch}/run")
    os.makedirs(landing)
    for k, text in enumerate(["x y\n", "x z\n"]):
        with open(os.path.join(landing, f"{k}.txt"), "w", encoding="utf-8") as f:
            f.write(text)
    counts = lambda: {r.word: r["count"] for r in stream_word_count(spark, landing, 1, run_dir=run).collect()}
    assert counts() == {"x": 2, "y": 1, "z": 1}
    found = [os.path.join(root, name) for root, _dirs, names in os.walk(run) for name in names]
    assert not [f for f in found if "/state/" in f]
    # As after a crash between a batch's output and its commit.
    for f in found:
        if os.path.basename(f) in ("1", ".1.crc") and "/commits/" in f:
            os.remove(f)
    assert counts() == {"x": 2, "y": 1, "z": 1}


class FailingOnce(Sink):
    """A sink whose first write fails, as if its executor were lost mid-batch."""

    failed: list = []

    def write(self, df, batch_id):
        if not FailingOnce.failed:
            FailingOnce.failed.append(batch_id)
            raise OSError("sink unavailable")
        super().write(df, batch_id)


def test_failure_between_sinks_converges_after_restart(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    topic = f"{scratch}/topic"
    feed(spark, topic, 0, [envelope(0, i, t0, person(i)) for i in range(5)], 1_000)
    sinks = standard_sinks(f"{scratch}/sinks", "parquet")
    flaky = [sinks[0], sinks[1], FailingOnce("csv", sinks[2].path), sinks[3]]
    checkpoint, offsets = f"{scratch}/checkpoint", f"{scratch}/offsets"
    with pytest.raises(Exception):
        run_to_end(ingest(read_topic(spark, "test-events", TopicFolder(topic)), PERSON, flaky, checkpoint, offsets))
    # The lake and JSON sinks already hold batch 0; the restart replays it.
    feed(spark, topic, 1, [envelope(0, 5, t0, person(5))], 1_001)
    run_to_end(ingest(read_topic(spark, "test-events", TopicFolder(topic)), PERSON, sinks, checkpoint, offsets))
    for sink in sinks:
        assert sorted(r.id for r in people_streams.stored_rows(spark, sink).collect()) == [0, 1, 2, 3, 4, 5]


def test_ingest_of_a_topic_without_records_stores_nothing(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    # Payloads made up for the test, none of which yields a record.
    feed(spark, f"{scratch}/topic", 0, [envelope(0, 0, t0, "oops"), envelope(0, 1, t0, "[]"),
                                        envelope(0, 2, t0, person(1), "other-topic")], 1_000)
    sinks = people_streams.run_ingest(spark, TopicFolder(f"{scratch}/topic"), f"{scratch}/run", "parquet")
    for sink in sinks:
        assert people_streams.stored_rows(spark, sink).count() == 0


def test_sliding_counts_and_word_stream_of_empty_input(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    feed(spark, f"{scratch}/topic", 0, [envelope(0, 0, t0, person(1), "other-topic")], 1_000)
    assert people_streams.sliding_counts(spark, TopicFolder(f"{scratch}/topic"), f"{scratch}/s").count() == 0
    landing = local_path(f"{scratch}/texts")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.txt"), "w", encoding="utf-8") as f:
        f.write("   \n\n")
    assert stream_word_count(spark, landing, run_dir=f"{scratch}/w").count() == 0


def test_per_batch_report_keeps_the_first_record_of_each_time_in_each_batch(spark, scratch):
    t1 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    t2 = dt.datetime(2026, 3, 1, 12, 5, tzinfo=UTC)
    topic = f"{scratch}/topic"
    feed(spark, topic, 0, [envelope(0, 0, t1, person(9)), envelope(0, 1, t1, "[" + person(3) + ",{}]"),
                           envelope(1, 0, t2, "{}")], 1_000)
    feed(spark, topic, 1, [envelope(0, 2, t1, person(5)), envelope(1, 1, t2, person(7))], 1_001)
    report = folder_report(f"{scratch}/report", PERSON_FIELDS)
    people_streams.run_ingest(spark, TopicFolder(topic, max_files_per_trigger=1), f"{scratch}/run", "parquet",
                              report=report)
    got = sorted((r.batch_id, r.timestamp.astimezone(UTC) if r.timestamp.tzinfo else r.timestamp.replace(tzinfo=UTC),
                  r.id, r.rank) for r in spark.read.parquet(f"{scratch}/report").collect())
    assert got == [(0, t1, 3, 1), (0, t2, None, 1), (1, t1, 5, 1), (1, t2, 7, 1)]


def test_continuous_ingest_runs_until_stopped(spark, scratch):
    import threading
    import time

    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    topic = f"{scratch}/topic"
    feed(spark, topic, 0, [envelope(0, i, t0, person(i)) for i in range(3)], 1_000)
    result = {}

    def run():
        result["sinks"] = people_streams.run_ingest(spark, TopicFolder(topic), f"{scratch}/run", "parquet",
                                                    trigger={"processingTime": "1 second"})

    worker = threading.Thread(target=run)
    worker.start()
    deadline = time.time() + 60
    while time.time() < deadline and not any(q.lastProgress for q in spark.streams.active):
        time.sleep(0.5)
    feed(spark, topic, 1, [envelope(0, 3, t0, person(3))], 1_001)
    lake = standard_sinks(f"{scratch}/run/sinks", "parquet")[0]
    while time.time() < deadline and people_streams.stored_rows(spark, lake).count() < 4:
        time.sleep(1)
    for query in spark.streams.active:
        query.stop()
    worker.join(timeout=60)
    assert not worker.is_alive()
    ids = sorted(r.id for r in people_streams.stored_rows(spark, result["sinks"][0]).collect())
    assert ids == [0, 1, 2, 3]


def test_ingest_job_resumes_from_its_run_folder(spark, scratch, small):
    tables = f"{scratch}/tables"
    load(spark, small, "person_topic").write.parquet(f"{tables}/person_topic.parquet")
    first = people_streams.ingest_person_topic(spark, tables, run_dir=f"{scratch}/run").count()
    again = people_streams.ingest_person_topic(spark, tables, run_dir=f"{scratch}/run").count()
    assert first == again > 0


def test_unordered_topic_folder_loses_no_message_across_batches(spark, scratch, small):
    topic = f"{scratch}/topic"
    # The table's rows spread over three files in no offset order.
    load(spark, small, "person_topic").repartition(3).write.parquet(topic)
    sinks = people_streams.run_ingest(spark, TopicFolder(topic, max_files_per_trigger=1), f"{scratch}/run", "parquet")
    stored = people_streams.stored_rows(spark, sinks[0]).count()
    assert stored == person_records(spark, small).count() > 0


def test_files_much_older_than_the_newest_are_read_after_a_restart(spark, scratch):
    folder = f"{scratch.removeprefix('file:')}/landing"
    os.makedirs(folder)

    def land(name, days):
        with open(f"{folder}/{name}", "w") as f:
            f.write(name)
        os.utime(f"{folder}/{name}", (time.time() - days * 86400,) * 2)

    def run():
        query = (stream_text(spark, folder).writeStream.format("parquet").option("path", f"{scratch}/out")
                 .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
        query.awaitTermination()
        return sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect())

    land("first", 0)
    assert run() == ["first"]
    land("old", 8)
    land("recent", 1)
    assert run() == ["first", "old", "recent"]


def ledger_rows(job):
    return sorted(tuple(r) for r in job.ledger().collect())


def test_bounded_ingest_keeps_a_ledger_and_counts_copies_once(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    topic = f"{scratch}/topic"
    # Messages made up for the test: offsets with gaps, copies far from their first delivery, useless payloads.
    feed(spark, topic, 0, [envelope(0, i, t0, person(i)) for i in (0, 1, 2, 5, 6, 9)] + [envelope(1, 7, t0, "oops"),
                           envelope(1, 8, t0, "[{},null]"), envelope(0, 9, t0, person(9)), envelope(0, 3, t0, person(3), "other")], 1_000)
    feed(spark, topic, 1, [envelope(0, 0, t0, person(0)), envelope(1, 9, t0, "[" + person(50) + ",{}]")], 1_001)
    job = people_streams.bounded_ingest(spark, TopicFolder(topic), f"{scratch}/run", 2, "parquet")
    job.run()
    expected = [(0, 0, 0, 1, 2, 2, 0), (0, 1, 7, 8, 2, 2, 2), (1, 0, 2, 5, 2, 2, 0), (1, 1, 9, 9, 1, 2, 0), (2, 0, 6, 9, 2, 2, 0)]
    assert ledger_rows(job) == expected
    stored = lambda: [sorted(-1 if r.id is None else r.id for r in people_streams.stored_rows(spark, s).collect()) for s in job.sinks]
    assert stored() == [[-1, -1, -1, 0, 1, 2, 5, 6, 9, 50]] * 4

    # Later the gaps are filled, and all that came before is delivered again.
    feed(spark, topic, 2, [envelope(0, i, t0, person(i)) for i in range(9)], 1_002)
    later = people_streams.bounded_ingest(spark, TopicFolder(topic), f"{scratch}/run", 2, "parquet")
    later.run()
    assert ledger_rows(later) == [*expected, (3, 0, 3, 4, 2, 2, 0), (4, 0, 7, 8, 2, 2, 0)]
    assert stored() == [[-1, -1, -1, *range(10), 50]] * 4
    for batch_id in (1, 3):
        later.process(batch_id)
    later.run()
    assert len(ledger_rows(later)) == 7 and stored() == [[-1, -1, -1, *range(10), 50]] * 4


class Counted(BoundedIngest):
    """Notes which batches run together."""

    calls = []

    def process(self, *batch_ids):
        self.calls.append(batch_ids)
        super().process(*batch_ids)


def test_small_batches_run_together_unless_something_runs_between_them(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    feed(spark, f"{scratch}/topic", 0, [envelope(0, i, t0, person(i)) for i in range(5)], 1_000)
    for name, after, expected in (("together", None, [(0, 1, 2)]), ("apart", lambda batch_id: None, [(0,), (1,), (2,)])):
        job = people_streams.bounded_ingest(spark, TopicFolder(f"{scratch}/topic"), f"{scratch}/{name}", 2, "parquet")
        Counted.calls.clear()
        Counted(job.messages, job.schema, job.sinks, job.state, job.size).run(after)
        assert Counted.calls == expected
        assert [r[:2] + r[4:] for r in ledger_rows(job)] == [(0, 0, 2, 2, 0), (1, 0, 2, 2, 0), (2, 0, 1, 1, 0)]


def test_bounded_ingest_continues_a_batch_that_failed_between_sinks(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    feed(spark, f"{scratch}/topic", 0, [envelope(0, i, t0, person(i)) for i in range(5)], 1_000)
    job = people_streams.bounded_ingest(spark, TopicFolder(f"{scratch}/topic"), f"{scratch}/run", 3, "parquet")
    FailingOnce.failed.clear()
    flaky = [*job.sinks[:2], FailingOnce("csv", job.sinks[2].path), job.sinks[3]]
    with pytest.raises(OSError):
        replace(job, sinks=flaky).run()
    assert ledger_rows(job) == []
    job.run()
    assert [r[:2] + r[4:] for r in ledger_rows(job)] == [(0, 0, 3, 3, 0), (1, 0, 2, 2, 0)]
    assert all(people_streams.stored_rows(spark, s).count() == 5 for s in job.sinks)


def test_bounded_ingest_of_an_empty_topic_has_an_empty_ledger(spark, scratch):
    spark.createDataFrame([], ENVELOPE).write.parquet(f"{scratch}/topic")
    job = people_streams.bounded_ingest(spark, TopicFolder(f"{scratch}/topic"), f"{scratch}/run", 3, "parquet")
    job.run()
    assert ledger_rows(job) == []


def test_delivered_offsets_grow_with_gaps_and_not_with_messages(spark, scratch):
    from tidewater.streaming.offsets import DeliveredOffsets, merged_intervals

    delivered = DeliveredOffsets(scratch)
    object.__setattr__(delivered.history, "every", 3)
    batch = lambda ids: spark.createDataFrame([(0, i) for i in ids], "partition int, offset long")
    for batch_id in range(7):
        delivered.record(batch(range(batch_id * 1000, batch_id * 1000 + 1000)), batch_id)
        delivered.record(batch(range(batch_id * 1000, batch_id * 1000 + 1000)), batch_id)
    delivered.record(batch([9000, 9001, 9003]), 7)
    assert sorted(tuple(r) for r in delivered.before(spark, 7).collect()) == [(0, 0, 5999), (0, 6000, 6999)]
    whole = merged_intervals(delivered.history.read(spark)).select("start", "stop")
    assert sorted(tuple(r) for r in whole.collect()) == [(0, 6999), (9000, 9001), (9003, 9003)]


def test_merged_changelog_gives_the_same_current_rows(spark, scratch):
    from tidewater.streaming.changelog import Changelog

    changes, expected = Changelog(scratch, ["k"], every=3), {}
    rows = lambda values: spark.createDataFrame([*values.items()], "k string, n long")
    for batch_id in range(8):
        update = {f"k{batch_id % 4}": batch_id, "hot": batch_id}
        changes.write(rows(update), batch_id)
        expected |= update
    changes.write(rows({"k3": 7, "hot": 7}), 7)
    current = changes.current(spark, rows({"": 0}).schema)
    assert {r.k: r.n for r in current.collect()} == expected
    read = changes.history.read(spark).select(F.input_file_name().alias("f")).distinct().collect()
    assert {re.search("[a-z]+/batch_id=.", r.f)[0] for r in read} == {"merged/batch_id=5", "changes/batch_id=6", "changes/batch_id=7"}


def test_messages_are_compared_with_few_intervals_however_many_gaps_a_partition_has(spark):
    from tidewater.streaming.offsets import in_intervals

    # Every second offset of one partition was delivered, and one long run after them.
    gaps = spark.range(5000).selectExpr("0 AS partition", "2 * id AS start", "2 * id AS stop")
    gaps = gaps.unionByName(spark.createDataFrame([(0, 20_000, 29_999)], "partition int, start bigint, stop bigint"))
    messages = spark.range(30_000).selectExpr("0 AS partition", "id AS offset")
    left = in_intervals(messages, gaps, inside=False)
    assert left.count() == 5000 + 10_000 and left.where("offset < 10000 AND offset % 2 = 0 OR offset >= 20000").isEmpty()
    assert in_intervals(messages, gaps).count() == 15_000
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert "div 1024" in plan
