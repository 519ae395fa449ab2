"""Library helpers that no job uses directly."""

import os

from pyspark.sql import types as T

from tidewater.functions.records import cast_columns
from tidewater.operators.relational import count_by, distinct_rows, mean_by, preview, project, sql
from tidewater.schemas import PERSON
from tidewater.sources.files import read_json
from tidewater.sources.streams import stream_json
from tidewater.storage import local_path
from tidewater.streaming.runner import run_to_end, start

# Records made up for the test: one JSON line each, plus a line that is an array.
LINES = ['{"id":1,"name":"a","salary":10}', '{"id":2,"name":"b"}', '[{"id":3},{"id":4}]']


def test_json_lines_batch_and_stream(spark, scratch):
    folder = local_path(f"{scratch}/in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    batch = sorted(r.id for r in read_json(spark, folder, schema=PERSON).collect())
    assert batch == [1, 2, 3, 4]
    query = start(stream_json(spark, folder, PERSON), "parquet", f"{scratch}/out", f"{scratch}/cp")
    run_to_end(query)
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3, 4]


def test_projection_casts_and_distinct_rows(spark):
    # Bytes made up for the test, with a deliberately invalid UTF-8 byte.
    df = spark.createDataFrame([(b"x\xffy", 1, "1"), (b"x\xffy", 1, "1"), (None, 2, "2")],
                               "value binary, `select` int, n string")
    renamed = project(df, "select", "n", rename={"select": "pick"})
    assert renamed.columns == ["pick", "n"]
    cast = cast_columns(df, value="string", n="int")
    assert cast.schema["value"].dataType == T.StringType() and cast.schema["n"].dataType == T.IntegerType()
    assert sorted((r.value, r.n) for r in cast.collect() if r.value) == [("x�y", 1), ("x�y", 1)]
    assert distinct_rows(df, "select", "n").count() == 2


def test_counts_means_sql_and_unordered_preview(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3)], "k string, v int")
    assert {r.k: r["count"] for r in count_by(df, "k").collect()} == {"a": 2, None: 1}
    assert {r.k: (r.avg, r.n) for r in mean_by(df, ["k"], "v", count_name="n").collect()} == {
        "a": (1.0, 2), None: (3.0, 1)}
    assert sql(spark, "SELECT count(*) AS c FROM {t} WHERE v IS NOT NULL", t=df).first().c == 2
    assert preview(df, 2).count() == 2
