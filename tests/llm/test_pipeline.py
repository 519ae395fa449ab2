import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, positions string, shared string"


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randrange(2, 9))) for _ in range(n))


def test_whole_pipeline_keeps_one_of_each_text_whatever_its_id(spark, scratch):
    fresh = [prose(k) for k in range(12)]
    near = fresh[0] + " end"
    # Shared ids with different texts, null ids, exact and near copies, repeated rows, empty and null texts.
    rows = [(5, fresh[0]), (9, fresh[0]), (5, fresh[1]), (None, fresh[2]), (None, fresh[3]), (None, fresh[3]), (20, near), (21, None), (22, ""), (23, "too short")]
    rows += [(30 + k, fresh[4 + k]) for k in range(8)] + [(30, fresh[4])]
    docs = spark.createDataFrame([(i, t, "en", "ab"[k % 2], 1, "own", "own") for k, (i, t) in enumerate(rows)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")

    stages, kept = dict(corpus_pipeline.STAGES), docs
    for name in ("exact dedup", "near-duplicate join"):
        kept = stages[name](spark, kept.where("length(text) > 20"), scratch)
        assert kept.columns == docs.columns
    texts = sorted(r.text for r in kept.collect())
    assert texts in (sorted(fresh), sorted([near, *fresh[1:]]))
    mixed = stages["source mixing"](spark, kept, scratch).collect()
    # Each source is repeated as its weight asks; the heavier one loses no document.
    assert {r.text for r in mixed if r.source == "b"} == {r.text for r in kept.collect() if r.source == "b"}
    assert {r.doc_id for r in mixed} & {None} and {r.positions for r in mixed} == {"own"}

    result = corpus_pipeline.run(spark, scratch).collect()
    assert result and all(r.lossless and 0 <= r.position <= 1 for r in result)
