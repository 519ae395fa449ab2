import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decoding import decode
from tidewater.functions.messages import message_records
from tidewater.functions.records import decode_json, decode_json_column, encode_json, nest, unnest
from tidewater.functions.timefmt import utc_text_trimmed_millis
from tidewater.plans import people
from tidewater.schemas import PERSON, PERSON_FIELDS

# Payloads made up for the test, one per decoding rule.
EDGE_PAYLOADS = [
    ('{"id":1,"name":"a"}', [(1, "a", None, None, None, None)]),
    ('[{"id":2},{"id":3}]', [(2, None, None, None, None, None), (3, None, None, None, None, None)]),
    ("{}", [(None,) * 6]),
    ("[null]", [(None,) * 6]),
    ("[]", []),
    ("oops", []),
    ("7", []),
    ('{"id":1', []),
    ("", []),
    ("   ", []),
    (None, []),
    ("null", []),
    ('﻿{"id":3}', []),
    ('{"id":"x","name":"b"}', [(None, "b", None, None, None, None)]),
    ('{"id":5,"salary":99999999999}', [(5, None, None, None, None, None)]),
    ('{"id":8,"extra":1},', [(8, None, None, None, None, None)]),
    ('{\n  "id": 9,\n  "name": "p q"\n}', [(9, "p q", None, None, None, None)]),
]


@pytest.mark.parametrize("payload,expected", EDGE_PAYLOADS)
def test_decode_rules(spark, payload, expected):
    df = spark.createDataFrame([(payload,)], "value string")
    got = [tuple(r) for r in unnest(decode_json(df, PERSON), "records").collect()]
    assert got == expected
    assert decode(payload) == expected


def test_decode_matches_brute_force_on_odd_topic(spark, odd):
    envelopes = spark.read.parquet(f"{odd}/person_topic.parquet")
    got = message_records(envelopes, PERSON, carry=("partition", "offset", "topic"))
    spark_rows = sorted(
        ((tuple(r[f] for f in PERSON_FIELDS), r["partition"], r["offset"], r["topic"], r["element"])
         for r in got.collect()), key=repr)
    expected = []
    for r in envelopes.collect():
        for i, rec in enumerate(decode(r["value"]), start=1):
            expected.append((rec, r["partition"], r["offset"], r["topic"], i))
    assert spark_rows == sorted(expected, key=repr)
    assert len(spark_rows) > 0


def test_encode_then_decode_round_trip(spark):
    # Person records made up for the test.
    rows = [(1, "Zoë \"q\"", 1970, 1, "f", 10), (None, None, None, None, None, None),
            (3, "文,\n", None, 12, " m ", 2 ** 31 - 1)]
    df = spark.createDataFrame(rows, PERSON)
    encoded = encode_json(df)
    texts = [r.value for r in encoded.collect()]
    assert texts[1] == "{}"
    assert "文" in texts[2]
    back = unnest(decode_json(encoded, PERSON), "records")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_encode_orders_is_exact_json(spark, odd):
    encoded = {r.id: json.loads(r.value) for r in
               people.load(spark, odd, "shop_orders").transform(lambda d: encode_json(d, keep=["id"])).collect()}
    source = people.load(spark, odd, "shop_orders").collect()
    for row in source:
        obj = encoded[row.id]
        for k, v in row.asDict().items():
            if v is None:
                assert k not in obj
            elif isinstance(v, dt.datetime):
                expected = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v
                assert obj[k] == expected.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
            else:
                assert obj[k] == v


def test_unnest_positions_and_nest_round_trip(spark):
    df = spark.createDataFrame([("a", [3, 1]), ("b", []), ("c", None)], "k string, xs array<int>")
    pos = [tuple(r) for r in df.select("k", F.posexplode("xs")).collect()]
    assert pos == [("a", 0, 3), ("a", 1, 1)]
    staff = spark.createDataFrame(
        [("d1", "x", 2), ("d1", "x", 1), ("d1", "x", 1), ("d2", "y", None)], "dept string, name string, v int")
    nested = nest(staff, {"id": "dept"}, {"name": "name", "v": "v"}, "department", "employees")
    flat = nested.select("department.id", F.explode("employees").alias("e")).select("id", "e.name", "e.v")
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(
        [("d1", "x", 2), ("d1", "x", 1), ("d1", "x", 1), ("d2", "y", None)], key=str)
    d1 = [r for r in nested.collect() if r.department.id == "d1"][0]
    assert [e.v for e in d1.employees] == [1, 1, 2]


def test_payloads_are_decoded_strictly(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    texts = ['{"id":1,"name":123}', '{"id":2,"name":true}', "{'id':3}", '{"id":NaN}', '{"id":4,"name":"n"}', '[{"id":5,"name":null},null]']
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(decode_json_column("value", schema).alias("r")).collect()
    plain = [r.r and [x and tuple(x) for x in r.r] for r in rows]
    assert plain == [[(1, None)], [(2, None)], None, None, [(4, "n")], [(5, None), None]]


def test_utc_text_in_an_hour_that_the_session_zone_skips(spark):
    ts = spark.sql("SELECT timestamp_millis(1772937000120) AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert ts.select(utc_text_trimmed_millis(F.col("t"))).first()[0] == "2026-03-08 02:30:00.12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_texts_are_told_from_other_values(spark):
    # Payloads made up for the test: texts that look like other values, and other values in place of texts.
    payloads = {'{"id":1,"name":"5"}': [(1, "5")], '{"id":2,"name":5}': [(2, None)], '{"name":"true"}': [(None, "true")],
                '[{"name":"a"},null,{"name":true},{"name":"-"}]': [(None, "a"), None, (None, None), (None, "-")],
                '{"name":{"a":1}}': [(None, None)], '{"name":["a"]}': [(None, None)], '{"name":""}': [(None, "")], "[null]": [None], "[]": [], "{": None}
    table = spark.createDataFrame([(p,) for p in payloads], "value string")
    decoded = table.select("value", decode_json_column("value", T.StructType.fromDDL("id int, name string")).alias("r"))
    assert {row.value: row.r and [r and tuple(r) for r in row.r] for row in decoded.collect()} == payloads
