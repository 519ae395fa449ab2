import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tidewater.sinks import files as sinks
from tidewater.sinks.fanout import Sink, fan_out, standard_sinks
from tidewater.sources.files import read_csv
from tidewater.storage import local_path

SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# Strings made up for the test: every kind of text a plain CSV or JSON round trip alters.
TRICKY = [
    (1, " padded ", dt.datetime(2026, 3, 1, 12, 0, 0, 123456)),
    (2, "", dt.datetime(2026, 3, 1, 12, 0, 0, 1)),
    (3, None, None),
    (4, 'quote " and, comma', dt.datetime(2026, 3, 2)),
    (5, "line\nbreak\r\nand back\\slash", dt.datetime(2026, 3, 3, 1, 2, 3)),
    (6, "Zoë 文 😀 ‏", dt.datetime(2026, 3, 4)),
    (7, "NULL", dt.datetime(2026, 3, 5)),
]


@pytest.mark.parametrize("kind", ["json", "csv", "parquet"])
def test_appends_read_back_unchanged(spark, scratch, kind):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    path = f"{scratch}/{kind}"
    write = {"json": sinks.append_json, "csv": sinks.append_csv, "parquet": sinks.append_parquet}[kind]
    write(df.where("id <= 3"), path)
    write(df.where("id > 3"), path)
    back = sinks.read_folder(spark, kind, path, SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(TRICKY)


def test_batch_appends_replace_their_own_batch(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    path = f"{scratch}/p"
    for _ in range(3):
        sinks.append_parquet(df, path, batch_id=7)
    sinks.append_parquet(df.limit(2), path, batch_id=8)
    assert spark.read.parquet(path).count() == len(TRICKY) + 2


def test_fan_out_twice_leaves_sinks_unchanged(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    targets = standard_sinks(scratch, "parquet", files=2)
    fan_out(df, targets, batch_id=0)
    fan_out(df, targets, batch_id=0)
    fan_out(df.where("id > 5"), targets, batch_id=1)
    assert not df.is_cached
    for target in targets:
        assert sorted(map(tuple, target.read(spark, SCHEMA).collect())) == sorted(TRICKY + TRICKY[5:])


def test_json_file_count_is_a_parameter(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    Sink("json", f"{scratch}/j", files=3).write(df, None)
    files = [f for f in os.listdir(local_path(f"{scratch}/j")) if f.startswith("part-")]
    assert len(files) <= 3


def test_export_refuses_an_existing_folder_and_writes_one_file(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    target = f"{scratch}/export"
    sinks.export(df, target, "csv", files=1, header="true")
    files = [f for f in os.listdir(local_path(target)) if f.startswith("part-")]
    assert len(files) == 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.export(df, target, "csv", files=1, header="true")
    assert [f for f in os.listdir(local_path(target)) if f.startswith("part-")] == files
    back = read_csv(spark, target, schema=SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(TRICKY)


@pytest.mark.parametrize("first", ["a\rb", "a\r\nb", "a\nb"])
def test_csv_keeps_rows_whatever_line_break_comes_first(spark, scratch, first):
    rows = [(1, first, "x"), (2, "plain", None), (3, "", "y")]
    sinks.append_csv(spark.createDataFrame(rows, "id int, name string, note string").coalesce(1), f"{scratch}/csv", batch_id=0)
    back = sinks.read_folder(spark, "csv", f"{scratch}/csv", spark.createDataFrame(rows, "id int, name string, note string").schema)
    assert sorted(tuple(r)[:3] for r in back.collect()) == rows
