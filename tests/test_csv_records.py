import os

import pytest

from tidewater.schemas import T
from tidewater.sources.files import read_csv
from tidewater.sources.streams import stream_csv
from tidewater.storage import local_path

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("note", T.StringType())])
NOTES = ["plain", 'a "quoted", text', "two\nlines", "three\r\nold\rlines\n", " spaces ", "", None, "ends in \r", "\n\n\n", '"', "é\\", "x" * 300]


def write(folder, rows, end, name="a.csv"):
    """One CSV file whose records end in ``end``."""
    os.makedirs(local_path(folder), exist_ok=True)
    text = lambda v: "\\N" if v is None else '"' + str(v).replace('"', '""') + '"'
    with open(f"{local_path(folder)}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in ["id,name,note", *(",".join(map(text, r)) for r in rows)]))


@pytest.fixture()
def small_splits(spark):
    """Files are cut every 100 bytes, as very large ones are at the usual size."""
    keys = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "64"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_readers_take_both_line_ends(spark, scratch, end):
    write(f"{scratch}/in", [(1, "x", "two\nlines"), (2, "y", "z")], end)
    table = read_csv(spark, f"{scratch}/in")
    assert table.columns == ["id", "name", "note"] and [tuple(r) for r in table.collect()] == [("1", "x", "two\nlines"), ("2", "y", "z")]
    write(f"{scratch}/stream", [(1, "x", "a"), (2, "y", "z")], end)
    query = (stream_csv(spark, f"{scratch}/stream", SCHEMA, header=True).writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == [(1, "x", "a"), (2, "y", "z")]
