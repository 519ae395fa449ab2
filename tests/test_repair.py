from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import types as T

from tidewater.sinks.fanout import standard_sinks
from tidewater.sinks.repair import SinkRepair

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("timestamp", T.TimestampType())])


def at(day):
    return datetime(2026, 3, day, 12, tzinfo=timezone.utc)


def test_sinks_get_lost_rows_back_and_lose_surplus_copies(spark, scratch):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    first = [(1, "a", at(1)), (1, "a", at(1)), (None, None, at(1)), (2, "", at(2))]
    second = [(1, "a", at(1)), (3, "x,\n\"y\"", at(2)), (None, "é ", at(3))]
    foreign = [(9, "never sent", at(1))]
    sinks = standard_sinks(f"{scratch}/sinks")
    lake, json, csv, parquet = sinks
    for sink in (lake, json, csv):
        sink.write(table(first), 0)
    for sink in (lake, csv):
        sink.write(table(second), 1)
        sink.write(table(second), 2)  # retried under a new id
    csv.write(table(foreign), 3)

    repair = lambda name: SinkRepair(table(first + second), SCHEMA, f"{scratch}/{name}").run(sinks)
    report = {}
    for r in repair("once").collect():
        assert r.stored + r.missing == r.expected + r.surplus and r.mended == r.expected
        report.setdefault(r.sink, Counter()).update(missing=r.missing, surplus=r.surplus, stored=r.stored)
    assert {kind: (c["stored"], c["missing"], c["surplus"]) for kind, c in report.items()} == {
        "lake": (10, 0, 3), "json": (4, 3, 0), "csv": (11, 0, 4), "parquet": (0, 7, 0)}

    held = lambda sink: Counter(map(tuple, sink.read(spark, SCHEMA).collect()))
    files = lambda: [sorted(sink.read(spark, SCHEMA).inputFiles()) for sink in sinks]
    wanted, before = Counter(map(tuple, table(first + second).collect())), files()
    assert all(held(sink) == wanted for sink in sinks)
    assert all(r.missing == r.surplus == 0 for r in repair("twice").collect()) and files() == before


def test_delta_tables_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="Delta"):
        SinkRepair(spark.createDataFrame([], SCHEMA), SCHEMA, scratch).run(standard_sinks(scratch, "delta"))


def test_sinks_without_differences_store_nothing_per_row(spark, scratch):
    rows = spark.createDataFrame([(i, str(i), at(1 + i % 2)) for i in range(300)], SCHEMA)
    sinks = standard_sinks(f"{scratch}/sinks")
    for sink in sinks:
        sink.write(rows, 0)
    report = SinkRepair(rows, SCHEMA, f"{scratch}/state").run(sinks).collect()
    assert [(r.expected, r.stored, r.missing, r.surplus, r.mended) for r in report] == [(150, 150, 0, 0, 150)] * 8
    stored = spark.read.option("recursiveFileLookup", "true").schema("day date").parquet(f"{scratch}/state")
    assert stored.count() <= 8


def test_a_value_in_another_column_is_another_row(spark, scratch):
    schema = T.StructType([T.StructField(name, T.IntegerType()) for name in ("low", "high")] + [SCHEMA["timestamp"]])
    csv = standard_sinks(f"{scratch}/sinks")[2]
    csv.write(spark.createDataFrame([(5, None, at(1)), (7, 7, at(1)), (7, 7, at(1))], schema), 0)
    (day,) = SinkRepair(spark.createDataFrame([(None, 5, at(1)), (7, 7, at(1))], schema), schema, f"{scratch}/state").run([csv]).collect()
    assert (day.expected, day.stored, day.missing, day.surplus, day.mended) == (2, 3, 1, 2, 2)
    assert sorted(map(repr, csv.read(spark, schema).select("low", "high").collect())) == ["Row(low=7, high=7)", "Row(low=None, high=5)"]
