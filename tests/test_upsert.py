import random

from pyspark.sql import functions as F

from tidewater.streaming.upsert import BUCKET, KeyedTable

SCHEMA = "id int, at int, name string"


def test_only_touched_buckets_are_rewritten_and_replays_change_nothing(spark, scratch):
    table = KeyedTable(scratch, ["id"], [("at", "desc"), ("name", "desc")], buckets=8)
    assert table.read(spark) is None
    pick, newest = random.Random(1), {}

    def merge(batch_id, rows):
        table.merge(spark.createDataFrame(rows, SCHEMA), batch_id)
        for r in rows:
            newest[r[0]] = max(newest.get(r[0], r), r, key=lambda x: x[1:])
        assert sorted(map(tuple, table.read(spark).collect()), key=repr) == sorted(newest.values(), key=repr)

    files = lambda: {r.f for r in table.read(spark).select(F.input_file_name().alias("f")).distinct().collect()}
    # The hot id 7, repeated rows and a null id.
    merge(0, [(pick.randrange(60), pick.randrange(9), "a") for _ in range(300)] + [(7, k, "hot") for k in range(50)] + [(None, 1, "no id")])
    before = files()
    assert len(before) == 8
    small = [(7, 100, "new"), (7, 100, "new"), (7, 3, "late")]
    merge(1, small)
    assert len(files() - before) == 1 and len(before - files()) == 1
    after = files()
    merge(1, small)
    assert {f.split(BUCKET)[0] for f in files()} == {f.split(BUCKET)[0] for f in after}
    merge(2, [(1000 + k, 1, "b") for k in range(100)])
    table.merge(spark.createDataFrame([], SCHEMA), 3)
    assert table.read(spark).count() == len(newest)
