"""Jobs without reference SQL compared with plain-Python versions on the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tidewater.plans import orders, people, people_streams, staff

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def _topic(spark, folder):
    seen = {}
    for r in people.load(spark, folder, "person_topic").collect():
        if r.topic == "test-events":
            seen.setdefault((r.partition, r.offset), r)
    return seen


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _time_text(ts):
    ts = _naive(ts)
    text = ts.strftime("%Y-%m-%d %H:%M:%S")
    millis = f"{ts.microsecond // 1000:03d}".rstrip("0")
    return f"{text}.{millis}" if millis else text


def test_topic_text_view(spark, odd):
    expected = {k: (_text(r.key), _text(r.value), r.topic, _time_text(r.timestamp)) for k, r in _topic(spark, odd).items()}
    got = {(r.partition, r.offset): (r.key, r.value, r.topic, r.timestamp)
           for r in people.topic_text_view(spark, odd).collect()}
    assert got == expected


def test_sliding_person_counts(spark, odd):
    expected = Counter()
    for r in _topic(spark, odd).values():
        ts = _naive(r.timestamp)
        seconds = int((ts - EPOCH).total_seconds())
        start = EPOCH + dt.timedelta(seconds=seconds - seconds % 300)
        for s in (start, start - dt.timedelta(minutes=5)):
            expected[(s, _text(r.value))] += 1
    got = {(_naive(r.window_start), r.value): r["count"] for r in people_streams.sliding_person_counts(spark, odd).collect()}
    assert got == dict(expected)


def test_orders_by_status_currency(spark, odd):
    groups = defaultdict(list)
    for r in orders.orders(spark, odd).collect():
        groups[(r.status, r.currency)].append(r.total)
    got = {(r.status, r.currency): (r.orders, r.total_sum) for r in orders.orders_by_status_currency(spark, odd).collect()}
    assert set(got) == set(groups)
    for key, totals in groups.items():
        present = [t for t in totals if t is not None]
        assert got[key][0] == len(totals)
        assert got[key][1] == (pytest.approx(sum(present)) if present else None)


def test_nest_departments_with_staff(spark, odd):
    groups = defaultdict(list)
    for r in staff.load(spark, odd, "staff").collect():
        groups[(r.dept_id, r.dept_name)].append((r.first_name, r.last_name, r.email, r.salary))

    def order(e):
        return tuple((v is not None, v if v is not None else 0 if isinstance(v, int) else "") for v in e)

    got = {(r.department.id, r.department.name): [tuple(e) for e in r.employees]
           for r in staff.nest_departments_with_staff(spark, odd).collect()}
    assert got == {k: sorted(v, key=order) for k, v in groups.items()}


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return _naive(v).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if isinstance(v, float):
        return repr(v)
    return str(v)


@pytest.mark.parametrize("job", [people.append_people_parquet, people.append_people_json,
                                 people.append_people_csv, people.append_people_lake, people.append_people_table])
def test_people_appends_read_back_unchanged(spark, odd, job):
    stored = people.person_records(spark, odd).select("id", "name", "dob_year", "dob_month", "gender",
                                                         "salary", "timestamp")
    expected = sorted((tuple(r) for r in stored.collect()), key=repr)
    assert sorted((tuple(r) for r in job(spark, odd).collect()), key=repr) == expected
