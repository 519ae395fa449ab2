"""Person-topic aggregates compared with plain-Python versions computed from
the same records (decoded by the plain-Python decoder) on the odd tables."""

import datetime as dt
from collections import defaultdict

import pytest

from decoding import decode
from tidewater.plans import people, people_streams
from tidewater.schemas import PERSON_FIELDS

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module")
def records(spark, odd):
    """(fields, timestamp, partition, offset, element) of every stored record."""
    seen = {}
    for r in people.load(spark, odd, "person_topic").collect():
        if r.topic == "test-events":
            seen.setdefault((r.partition, r.offset), r)
    out = []
    for (p, o), r in seen.items():
        for element, rec in enumerate(decode(r.value), start=1):
            out.append((rec, _naive(r.timestamp), p, o, element))
    return out


def _by(records, key):
    groups = defaultdict(list)
    for rec in records:
        groups[key(rec)].append(rec)
    return groups


def _floor(ts, minutes):
    seconds = int((ts - EPOCH).total_seconds())
    return EPOCH + dt.timedelta(seconds=seconds - seconds % (minutes * 60))


def _salaries(group):
    return [rec[0][5] for rec in group if rec[0][5] is not None]


def test_per_timestamp_aggregates(spark, odd, records):
    groups = _by(records, lambda r: r[1])
    means = {_naive(r.timestamp): (r.avg_salary, r.records)
             for r in people.mean_salary_per_timestamp(spark, odd).collect()}
    extremes = {_naive(r.timestamp): (r.max_salary, r.min_salary)
                for r in people.salary_extremes_per_timestamp(spark, odd).collect()}
    for ts, group in groups.items():
        sal = _salaries(group)
        assert means[ts][1] == len(group)
        assert means[ts][0] == pytest.approx(sum(sal) / len(sal)) if sal else means[ts][0] is None
        assert extremes[ts] == ((max(sal), min(sal)) if sal else (None, None))
    assert set(means) == set(groups) == set(extremes)


def test_per_row_extremes_and_numbering(spark, odd, records):
    groups = _by(records, lambda r: r[1])
    rows = people.salary_extremes_per_row(spark, odd).collect()
    assert len(rows) == len(records)
    for r in rows:
        sal = _salaries(groups[_naive(r.timestamp)])
        assert (r.max_salary, r.min_salary) == ((max(sal), min(sal)) if sal else (None, None))
    expected = {}
    for ts, group in groups.items():
        ordered = sorted(group, key=lambda x: (x[0][0] is None, x[0][0] or 0, x[2], x[3], x[4]))
        for i, rec in enumerate(ordered, start=1):
            expected[(rec[2], rec[3], rec[4])] = i
    got = {(r.partition, r.offset, r.element): r.rank for r in people.number_people_per_timestamp(spark, odd).collect()}
    assert got == expected


def test_hourly_and_sliding_windows(spark, odd, records):
    hourly = _by(records, lambda r: _floor(r[1], 60))
    got = {_naive(r.window_start): (r.records, r.people) for r in people.hourly_record_counts(spark, odd).collect()}
    assert got == {h: (len(g), len({rec[0][0] for rec in g if rec[0][0] is not None})) for h, g in hourly.items()}
    sliding = defaultdict(list)
    for rec in records:
        start = _floor(rec[1], 5)
        sliding[start].append(rec)
        sliding[start - dt.timedelta(minutes=5)].append(rec)
    got = {_naive(r.window_start): (r.records, r.avg_salary) for r in people.mean_salary_per_window(spark, odd).collect()}
    assert set(got) == set(sliding)
    for start, group in sliding.items():
        sal = _salaries(group)
        assert got[start][0] == len(group)
        assert got[start][1] == pytest.approx(sum(sal) / len(sal)) if sal else got[start][1] is None


def test_first_per_hour_birth_months_and_latest(spark, odd, records):
    firsts = {}
    for rec in records:
        hour = _floor(rec[1], 60)
        key = (rec[0][0] is None, rec[0][0] or 0, rec[2], rec[3], rec[4])
        if hour not in firsts or key < firsts[hour][0]:
            firsts[hour] = (key, rec[0])
    got = {_naive(r.hour): tuple(r[f] for f in PERSON_FIELDS) for r in people.first_person_per_hour(spark, odd).collect()}
    assert got == {h: rec for h, (_, rec) in firsts.items()}

    months = defaultdict(int)
    for rec in records:
        months[(rec[0][2], rec[0][3])] += 1
    assert {(r.dob_year, r.dob_month): r.records for r in people.people_by_birth_month(spark, odd).collect()} == months

    latest = {}
    for rec in records:
        if rec[0][0] is None:
            continue
        key = (rec[1], rec[2], rec[3], rec[4])
        if rec[0][0] not in latest or key > latest[rec[0][0]][0]:
            latest[rec[0][0]] = (key, rec[0] + (rec[1],))
    got = {r.id: tuple(r[f] for f in PERSON_FIELDS) + (_naive(r.timestamp),)
           for r in people_streams.latest_record_per_person(spark, odd).collect()}
    assert got == {i: v for i, (_, v) in latest.items()}


def test_estimates_stay_within_their_bounds(spark, odd, records):
    hourly = _by(records, lambda r: _floor(r[1], 60))
    estimates = {_naive(r.hour): r.people_estimate for r in people.approx_distinct_people_per_hour(spark, odd).collect()}
    close = 0
    for hour, group in hourly.items():
        exact = len({rec[0][0] for rec in group if rec[0][0] is not None})
        close += abs(estimates[hour] - exact) <= 0.05 * exact
    assert close >= 0.95 * len(hourly)
    medians = {_naive(r.hour): r.median_estimate for r in people.approx_salary_median_per_hour(spark, odd).collect()}
    for hour, group in hourly.items():
        sal = sorted(_salaries(group))
        if not sal:
            assert hour not in medians
            continue
        # 1-based ranks of the estimate; no rank is nearer n/2 than 0.5 when n is odd.
        ranks = [i for i, v in enumerate(sal, start=1) if v == medians[hour]]
        assert any(abs(r - len(sal) / 2) <= max(0.01 * len(sal), 0.5) for r in ranks)
