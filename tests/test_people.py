"""Person-topic jobs checked against plain-Python versions over the odd tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

from decoding import decode
from tidewater.schemas import PERSON_FIELDS
from tidewater.plans import people


def _messages(spark, folder):
    """Envelopes of the topic, each (partition, offset) once, in plain Python."""
    seen = {}
    for r in people.load(spark, folder, "person_topic").collect():
        if r.topic == "test-events":
            seen.setdefault((r.partition, r.offset), r)
    return seen


def reason(value):
    if value is None:
        return "null"
    text = value.decode("utf-8", errors="replace")
    if text.strip(" \t\n\r\x0b\x0c") == "":
        return "blank"
    stripped = text.lstrip(" \t\r\n")
    try:
        parsed, _ = json.JSONDecoder().raw_decode(stripped)
    except ValueError:
        return "invalid"
    if not isinstance(parsed, (dict, list)) or (
            isinstance(parsed, list) and any(not (v is None or isinstance(v, dict)) for v in parsed)):
        return "invalid"
    if parsed == []:
        return "empty_array"
    if all(all(f is None for f in rec) for rec in decode(value)):
        return "no_fields"
    return None


def test_quarantine_reasons_match_plain_python(spark, odd):
    messages = _messages(spark, odd)
    expected = sorted((p, o, reason(r.value)) for (p, o), r in messages.items() if reason(r.value))
    got = sorted((r.partition, r.offset, r.reason) for r in people.quarantine_bad_payloads(spark, odd).collect())
    assert got == expected
    counts = {(r.hour, r.reason): r.messages for r in people.quarantine_reason_counts(spark, odd).collect()}
    assert sum(counts.values()) == len(expected)


def test_delivery_quality_matches_plain_python(spark, odd):
    raw = [r for r in people.load(spark, odd, "person_topic").collect() if r.topic == "test-events"]
    messages = _messages(spark, odd)
    envelopes = Counter(r.partition for r in raw)
    distinct = Counter(p for p, _ in messages)
    usable = Counter((p, r.key, r.value) for (p, _), r in messages.items() if reason(r.value) is None)
    retried = Counter()
    for (p, _k, _v), n in usable.items():
        retried[p] += n - 1
    got = {r.partition: (r.envelopes, r.messages, r.redelivered, r.retried)
           for r in people.delivery_quality_per_partition(spark, odd).collect()}
    assert got == {p: (envelopes[p], distinct[p], envelopes[p] - distinct[p], retried[p]) for p in envelopes}


def test_first_person_per_timestamp_matches_plain_python(spark, odd):
    best = {}
    for (p, o), r in _messages(spark, odd).items():
        for element, rec in enumerate(decode(r.value), start=1):
            key = (rec[0] is None, rec[0] if rec[0] is not None else 0, p, o, element)
            if r.timestamp not in best or key < best[r.timestamp][0]:
                best[r.timestamp] = (key, rec)
    got = {r.timestamp: tuple(r)[:6] for r in people.first_person_per_timestamp(spark, odd).collect()}
    assert got == {t: rec for t, (_, rec) in best.items()}


def test_topic_table_written_as_a_folder_of_files(spark, odd, scratch):
    tables = f"{scratch}/tables"
    people.load(spark, odd, "person_topic").repartition(3).write.parquet(f"{tables}/person_topic.parquet")
    single = sorted(map(repr, people.first_person_per_timestamp(spark, odd).collect()))
    assert sorted(map(repr, people.first_person_per_timestamp(spark, tables).collect())) == single
    from tidewater.plans import people_streams
    stored = people_streams.ingest_person_topic(spark, tables).count()
    assert stored == people.person_records(spark, odd).count() > 0


def test_late_share_per_partition_hour_matches_plain_python(spark, odd):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    stats = defaultdict(lambda: [0, 0, None])
    by_partition = defaultdict(list)
    for (p, o), r in _messages(spark, odd).items():
        by_partition[p].append((o, r.timestamp if r.timestamp.tzinfo else r.timestamp.replace(tzinfo=dt.timezone.utc)))
    for p, msgs in by_partition.items():
        latest = None
        for o, ts in sorted(msgs):
            ms = int((ts - epoch).total_seconds() * 1000)
            hour = epoch + dt.timedelta(hours=ms // 3_600_000)
            entry = stats[(p, hour)]
            entry[0] += 1
            if latest is not None and latest - ms > 600_000:
                entry[1] += 1
                entry[2] = max(entry[2] or 0, latest - ms)
            latest = ms if latest is None else max(latest, ms)
    got = {}
    for r in people.late_share_per_partition_hour(spark, odd).collect():
        hour = r.hour if r.hour.tzinfo else r.hour.replace(tzinfo=dt.timezone.utc)
        got[(r.partition, hour)] = [r.messages, r.late, r.max_lag_ms]
        assert r.late_share == r.late / r.messages
    assert got == {k: v for k, v in stats.items()}


def test_distinct_records_ignore_time_and_position(spark, small):
    records = [tuple(r[f] for f in PERSON_FIELDS) for r in people.person_records(spark, small).collect()]
    got = [tuple(r) for r in people.distinct_person_records(spark, small).collect()]
    assert len(got) == len(set(got)) and set(got) == set(records)


def test_person_changes_equal_a_pass_over_each_sorted_history(spark, small, odd):
    for folder in (small, odd):
        histories = defaultdict(list)
        for r in people.person_records(spark, folder).collect():
            if r.id is not None:
                histories[r.id].append((r.timestamp, r.partition, r.offset, r.element, tuple(r[f] for f in PERSON_FIELDS)))
        expected = []
        for history in histories.values():
            history.sort(key=lambda h: h[:4])
            for before, now in zip([None, *history], history):
                if before is None or before[4] != now[4]:
                    expected.append((*now[4], *now[:4], "update" if before else "insert"))
        got = [tuple(r) for r in people.person_changes_per_id(spark, folder).collect()]
        assert Counter(got) == Counter(expected) and any(r[-1] == "update" for r in got)
