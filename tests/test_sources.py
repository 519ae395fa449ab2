import os

from pyspark.sql import Observation
from pyspark.sql import types as T
from tidewater.sources.files import read_json_documents
from tidewater.storage import local_path

# Documents made up for the test: an array, a lone object, a truncated one.
DOCS = {
    "a.json": '[{"array":[1,2],"dict":{"key":"k"},"int":5,"string":"s"},\n {"array":[],"int":6}]',
    "b.json": '{\n  "string": "only",\n  "array": [3]\n}',
    "c.json": '[{"array":[4],"int":7},{"array":',
}


def _write(folder, files):
    os.makedirs(folder)
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)


def test_whole_documents_one_record_per_element(spark, scratch):
    folder = local_path(f"{scratch}/docs")
    _write(folder, DOCS)
    seen = Observation()
    docs = read_json_documents(spark, folder, observation=seen)
    assert docs.records.columns == ["array", "dict", "int", "string"]
    got = sorted((tuple(r.array or []), r.int, r.string) for r in docs.records.collect())
    assert got == [((), 6, None), ((1, 2), 5, "s"), ((3,), None, "only")]
    assert docs.records.count() > 0 and seen.get["unreadable"] == 1
    assert [os.path.basename(r._file) for r in docs.unreadable.collect()] == ["c.json"]


def test_declared_schema_keeps_missing_fields_null(spark, scratch):
    folder = local_path(f"{scratch}/docs")
    _write(folder, DOCS)
    schema = T.StructType([T.StructField("int", T.LongType()), T.StructField("other", T.StringType())])
    rows = sorted((r.int, r.other) for r in read_json_documents(spark, folder, schema).records.collect()
                  if r.int is not None)
    assert rows == [(5, None), (6, None)]


def test_inferred_text_field_that_does_not_fit_becomes_null(spark, scratch):
    from tidewater.plans.documents import read_json_arrays

    folder = local_path(f"{scratch}/keyed")
    # Documents made up for the test: one holds text where a number belongs.
    _write(folder, {"a.json": '[{"array":[1],"int":5,"string":"s"}]', "b.json": '{"int":"five","dict":{"key":"k"}}'})
    rows = sorted(((r.int, r.string, r.dict.key if r.dict else None) for r in read_json_arrays(spark, folder).collect()),
                  key=repr)
    assert rows == [(5, "s", None), (None, None, "k")]


def test_whole_documents_are_read_without_a_text_reader_for_each_file(spark, scratch):
    import gzip

    from tidewater.sources.files import _whole_texts

    folder = local_path(f"{scratch}/docs")
    # Documents made up for the test: a plain, a truncated and a compressed one, the last in a folder of its own.
    _write(folder, {"a.json": '{"int":1}\r\n', "b.json": "["})
    os.makedirs(f"{folder}/more")
    with gzip.open(f"{folder}/more/c.json.gz", "wt", encoding="utf-8") as f:
        f.write('[{"int":2},{"int":3}]')
    texts = _whole_texts(spark, folder)
    assert {os.path.basename(r._file): r.value for r in texts.collect()} == {
        "a.json": '{"int":1}\r\n', "b.json": "[", "c.json.gz": '[{"int":2},{"int":3}]'}
    assert "binaryFile" in texts._jdf.queryExecution().toString()
    docs = read_json_documents(spark, folder)
    assert sorted(r.int for r in docs.records.collect()) == [1, 2, 3]
    assert [os.path.basename(r._file) for r in docs.unreadable.collect()] == ["b.json"]


def test_documents_with_an_inferred_schema_are_opened_once(spark, scratch):
    folder = local_path(f"{scratch}/docs")
    _write(folder, {f"{i}.json": f'{{"int":{i}}}' for i in range(60)} | {"cut.json": "["})
    docs = read_json_documents(spark, folder)
    assert sorted(r.int for r in docs.records.collect()) == list(range(60))
    assert [os.path.basename(r._file) for r in docs.unreadable.collect()] == ["cut.json"]
    read = docs.records.inputFiles()
    assert len(read) < 60 and not any(local_path(f"{scratch}/docs") in file for file in read)


def test_documents_of_a_table_need_no_files_and_are_parsed_once(spark, scratch):
    # Documents made up for the test, with a null record, an empty array, an empty text and none.
    bodies = DOCS | {"d.json": "[null]", "e.json": "[]", "f.json": "", "g.json": None}
    table = spark.createDataFrame([*bodies.items()], "path string, body string")
    docs = read_json_documents(spark, table)
    got = sorted(((tuple(r.array or []), r.int, r.string) for r in docs.records.collect()), key=repr)
    assert got == [((), 6, None), ((), None, None), ((1, 2), 5, "s"), ((3,), None, "only")]
    assert {"c.json", "g.json"} <= {r._file for r in docs.unreadable.collect()}
    plan = docs.records._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" not in plan and plan.count("from_json") == 1
