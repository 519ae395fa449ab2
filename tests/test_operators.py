import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.joins import lookup_join
from tidewater.operators.ranking import first_per_group, number_rows, with_group_extremes
from tidewater.operators.relational import cached, conform, preview, where_equal, where_range
from tidewater.operators.sequences import max_before
from tidewater.schemas import PERSON
from tidewater.storage import local_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_safe_lookup_join_multiplies_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (None, "z")], "k int, r string")
    out = lookup_join(left, right, "k")
    assert out.columns == ["k", "l", "r"]
    assert out.count() == 5
    assert "BroadcastHashJoin" in plan_text(out)


def test_lookup_join_skips_broadcast_above_the_bound(spark):
    left = spark.range(50).withColumnRenamed("id", "k")
    right = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    out = lookup_join(left, right, "k", max_broadcast_rows=10)
    assert out.count() == 50
    assert "ResolvedHint" not in out._jdf.queryExecution().analyzed().toString()


def test_lookup_join_plain_equality_and_clashing_names(spark):
    left = spark.createDataFrame([(1, "a", 5), (None, "b", 6)], "k int, name string, id int")
    right = spark.createDataFrame([(1, "x", 7), (None, "y", 8)], "kk int, name string, id int")
    out = lookup_join(left, right, "k", "kk", null_safe=False)
    assert out.columns == ["k", "name", "id", "name_right", "id_right"]
    assert [tuple(r) for r in out.collect()] == [(1, "a", 5, "x", 7)]


def test_filters_drop_nulls_and_are_exact(spark):
    df = spark.createDataFrame([("pending", 40.0), ("Pending", 41.0), ("pending ", 50.0), (None, None),
                                ("pending", 40.5)], "status string, total double")
    assert where_equal(df, "status", "pending").count() == 2
    assert [r.total for r in where_range(df, "total", above=40).collect()] == [41.0, 50.0, 40.5]
    assert where_range(df, "total", at_most=40).count() == 1


def test_filters_reach_the_parquet_scan(spark, small):
    df = where_range(spark.read.parquet(f"{small}/user_profiles.parquet"), "id", at_most=20).select("id")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(id), LessThanOrEqual(id,20)]" in plan
    assert "ReadSchema: struct<id:int>" in plan


def test_conform_checks_names_and_widening(spark):
    ok = spark.createDataFrame([(1, "a", 1970, 1, "f", 5, dt.datetime(2026, 3, 1))],
                               "id int, name string, dob_year int, dob_month int, gender string, "
                               "salary int, timestamp timestamp")
    assert conform(ok, PERSON).columns == [f.name for f in PERSON.fields]
    with pytest.raises(ValueError, match="missing"):
        conform(ok.drop("gender"), PERSON)
    narrowing = ok.withColumn("salary", F.col("salary").cast("double"))
    with pytest.raises(ValueError, match="lose"):
        conform(narrowing, PERSON)
    widened = T.StructType([T.StructField("id", T.LongType())])
    assert conform(ok, widened).schema == widened


def test_preview_is_top_n_and_cached_releases(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(30)], "k int, v int")
    top = preview(df, 5, order_by=["v"])
    assert [r.v for r in top.collect()] == [0, 1, 2, 3, 4]
    assert "TakeOrderedAndProject" in plan_text(top)
    with cached(df) as kept:
        assert kept.is_cached
    assert not df.is_cached


def _records(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = [(rnd.choice([None, 1, 2, 3, 4242, 4242, 4242]), rnd.randint(0, 5), i // 3, i % 3,
             rnd.choice([None, 10, 20, 30])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id int, ts int, offset int, element int, salary int")


def test_first_per_group_matches_brute_force(spark):
    rows, df = _records(spark)
    got = {r.ts: (r.id, r.offset, r.element) for r in
           first_per_group(df, ["ts"], [("id", "asc_nulls_last"), "offset", "element"]).collect()}
    expected = {}
    for idv, ts, off, el, _ in rows:
        key = (idv is None, idv if idv is not None else 0, off, el)
        if ts not in expected or key < expected[ts][0]:
            expected[ts] = (key, (idv, off, el))
    assert got == {ts: v for ts, (_, v) in expected.items()}
    latest = {r.id: (r.ts, r.offset) for r in
              first_per_group(df.where("id is not null"), ["id"], [("ts", "desc"), ("offset", "desc")]).collect()}
    assert latest[4242] == max((ts, off) for idv, ts, off, _, _ in rows if idv == 4242)


def test_number_rows_has_no_ties(spark):
    _, df = _records(spark)
    ranked = number_rows(df, ["ts"], [("id", "asc_nulls_last"), "offset", "element"])
    per_group = ranked.groupBy("ts").agg(F.count("*").alias("n"), F.max("rank").alias("m"),
                                         F.countDistinct("rank").alias("d"))
    assert all(r.n == r.m == r.d for r in per_group.collect())


def test_group_extremes_per_row_match_window(spark):
    rows, df = _records(spark)
    got = sorted((tuple(r) for r in with_group_extremes(df, ["ts"], "salary").collect()), key=repr)
    by_ts = {}
    for r in rows:
        if r[4] is not None:
            by_ts.setdefault(r[1], []).append(r[4])
    expected = sorted((r + ((max(by_ts[r[1]]), min(by_ts[r[1]])) if r[1] in by_ts else (None, None))
                       for r in rows), key=repr)
    assert got == expected


@pytest.mark.parametrize("block", [1, 4, 1 << 20])
def test_max_before_matches_brute_force(spark, block):
    rnd = random.Random(3)
    rows = [(p, o, rnd.randint(0, 100)) for p in range(3) for o in range(60)]
    df = spark.createDataFrame(rows, "p int, o long, t int")
    got = {(r.p, r.o): r.max_before for r in max_before(df, ["p"], "o", "t", block_size=block).collect()}
    for p, o, _ in rows:
        earlier = [t for pp, oo, t in rows if pp == p and oo < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)


def test_spread_numbering_equals_window_numbering_with_a_hot_group(spark):
    rnd = random.Random(11)
    # One group holds half the rows; a null group key is included.
    rows = [(rnd.choice([7, 7, 7, 1, 2, None]), rnd.choice([None, 3, 5]), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, k int, pos int")
    order = [("k", "asc_nulls_last"), "pos"]
    plain = {(r.g, r.pos): r.rank for r in number_rows(df, ["g"], order).collect()}
    spread_df = number_rows(df, ["g"], order, spread=True, slices=6)
    spread = {(r.g, r.pos): r.rank for r in spread_df.collect()}
    assert spread == plain
    ranged = df.repartitionByRange(6, "g", "k", "pos").withColumn("s", F.spark_partition_id())
    assert ranged.where("g = 7").select("s").distinct().count() > 1


def test_lookup_join_of_a_stream_with_a_static_table(spark, scratch):
    folder = local_path(f"{scratch}/in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("1,x\n2,y\n")
    stream = spark.readStream.schema("k int, v string").csv(folder)
    lookup = spark.createDataFrame([(1, "one"), (None, "none")], "k int, name string")
    joined = lookup_join(stream, lookup, "k")
    query = joined.writeStream.format("memory").queryName("lookup_stream").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [tuple(r) for r in spark.sql("SELECT * FROM lookup_stream").collect()] == [(1, "x", "one")]


def test_top_n_per_group_matches_brute_force_and_limits_before_the_shuffle(spark):
    rows, df = _records(spark)
    top = first_per_group(df, ["ts"], [("offset", "desc"), ("element", "desc")], keep=["offset", "element"],
                          n=3, name="pos")
    got = sorted((r.ts, r.pos, r.offset, r.element) for r in top.collect())
    expected = []
    for ts in {r[1] for r in rows}:
        best = sorted(((r[2], r[3]) for r in rows if r[1] == ts), reverse=True)[:3]
        expected += [(ts, i, o, e) for i, (o, e) in enumerate(best, start=1)]
    assert got == sorted(expected)
    assert "WindowGroupLimit" in plan_text(top)
