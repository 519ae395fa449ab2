import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tidewater.sinks.compaction import DailyFiles
from tidewater.sinks.files import append_parquet
from tidewater.storage import local_path

SCHEMA = "id int, timestamp timestamp, day string"


@pytest.fixture()
def landed(spark, scratch):
    """Lands batches of (id, day of March, hour) and knows all rows so far."""
    rows = []

    def land(batch_id, *times):
        new = [(i, None if day is None else dt.datetime(2026, 3, day, hour, 59, 59, 123456, dt.timezone.utc), "own") for i, day, hour in times]
        rows.extend(new)
        append_parquet(spark.createDataFrame(new, SCHEMA).drop("day"), f"{scratch}/landing", batch_id=batch_id)

    land.rows = rows
    return land


def held(days, spark):
    return Counter((r.id, r.timestamp and r.timestamp.astimezone(dt.timezone.utc), r.day) for r in days.read(spark).collect())


def expected(rows):
    return Counter((i, t, t and t.date()) for i, t, _ in rows)


def data_files(folder):
    return sorted(os.path.join(root, f) for root, _, files in os.walk(local_path(folder)) for f in files if f.endswith(".parquet"))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_days_grow_by_later_batches_and_stay_one_file(spark, scratch, landed, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = DailyFiles(f"{scratch}/landing", f"{scratch}/days", rows_per_file=10)
        landed(0, *[(k % 3, 1, k % 24) for k in range(8)], (5, 2, 23))
        landed(1, (5, 2, 23), (6, None, 0))
        assert held(days, spark) == expected(landed.rows)
        assert days.compact(spark) and not days.compact(spark)
        assert held(days, spark) == expected(landed.rows)
        before = data_files(f"{scratch}/days")
        assert len([f for f in before if "/day=" in f]) == 3
        # A day that already has its file, a new one, and one that outgrows a file.
        landed(2, (7, 2, 0), (8, 3, 12), *[(9, 4, 1)] * 35)
        assert held(days, spark) == expected(landed.rows)
        days.compact(spark)
        assert held(days, spark) == expected(landed.rows)
        new = [f for f in data_files(f"{scratch}/days") if f not in before and "/day=" in f]
        sizes = Counter(f.split("/day=")[1][:10] for f in new)
        assert sizes["2026-03-02"] == sizes["2026-03-03"] == 1 and "2026-03-01" not in sizes
        assert all(spark.read.parquet(f).count() <= 10 for f in new)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_run_that_stops_midway_changes_nothing(spark, scratch, landed, monkeypatch):
    days = DailyFiles(f"{scratch}/landing", f"{scratch}/days")
    landed(0, (1, 1, 1), (1, 1, 1), (2, 2, 2))
    days.compact(spark)
    landed(1, (3, 1, 5))
    write = DataFrameWriter.parquet

    def lost(self, path, *args, **kwargs):
        if path.endswith("/manifest"):
            raise OSError("storage unavailable")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", lost)
    with pytest.raises(OSError):
        days.compact(spark)
    monkeypatch.undo()
    assert held(days, spark) == expected(landed.rows)
    assert days.compact(spark)
    assert held(days, spark) == expected(landed.rows)


def test_nothing_landed_is_nothing_to_compact(spark, scratch):
    days = DailyFiles(f"{scratch}/landing", f"{scratch}/days")
    assert not days.compact(spark)
    with pytest.raises(FileNotFoundError):
        days.read(spark)
