import datetime as dt
import json

import pytest

from tidewater.plans.people import payload_field_inventory, topic_messages
from tidewater.schemas import ENVELOPE

from decoding import decode


def kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "int" if -2**31 <= v < 2**31 else "number"
    return {float: "number", str: "string", type(None): "null", list: "array", dict: "object"}[type(v)]


def expected(messages):
    found = {}
    for m in messages:
        if decode(m.value):
            value, _ = json.JSONDecoder().raw_decode(m.value.decode("utf-8", "replace").lstrip())
            for record in value if isinstance(value, list) else [value]:
                for name, v in (record or {}).items():
                    found.setdefault((name, kind(v)), []).append(m.timestamp)
    return {k: (len(t), min(t), max(t)) for k, t in found.items()}


def inventory(spark, tables):
    return {(r.field, r.type): (r.records, r.first_time, r.last_time) for r in payload_field_inventory(spark, tables).collect()}


@pytest.mark.parametrize("table", ["small", "odd"])
def test_inventory_of_the_topic_equals_a_plain_parse(spark, request, table):
    tables = request.getfixturevalue(table)
    assert inventory(spark, tables) == expected(topic_messages(spark, tables).collect())


def test_inventory_of_odd_payloads(spark, scratch):
    # Payloads made up for the test.
    texts = ['{"id":1,"id":"x","ID":2," id":2.0}', '[{"a":1e2,"b":{"c":1}},null,{"a":[1],"b":true,"":null}]', '{"a":2147483648,"b":-2147483648} tail', "[]", "{}", "5", "oops", "[{},7]", '{"a":99999999999999999999999}', "[{\"id\":1}", "", None]
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None if t is None else t.encode(), "test-events", 0, i, t0 + dt.timedelta(seconds=i), 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{scratch}/person_topic.parquet")
    got = inventory(spark, scratch)
    assert got == expected(topic_messages(spark, scratch).collect())
    assert {k for k in got if k[0].strip().lower() == "id"} == {("id", "string"), ("ID", "int"), (" id", "number")}
