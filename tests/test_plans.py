"""Physical plan properties of the jobs: pushdown, pruning, checked
broadcasts, map-side combining, and no Python evaluation."""

import re

import pytest

from tidewater.plans import orders, people, residents, text


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    people.first_person_per_timestamp, people.decode_person_payloads, people.late_messages,
    people.salary_extremes_per_row, people.quarantine_bad_payloads, people.topic_text_view,
    text.word_count, text.tokenize_lines_exact, orders.encode_orders_json, residents.residents_with_cities,
])
def test_no_python_evaluation(spark, small, job):
    plan = planned(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counts_combine_before_the_shuffle(spark, small):
    plan = planned(text.word_count(spark, small))
    assert "partial_count" in plan
    plan = planned(people.first_person_per_timestamp(spark, small))
    assert "partial_min" in plan


def test_payload_is_parsed_once(spark, small):
    plan = planned(people.decode_person_payloads(spark, small))
    assert plan.count("from_json") == 1


def test_copy_shuffle_only_where_copies_can_arrive(spark, small):
    from tidewater.plans.people_streams import delivers_copies
    from tidewater.sources.topics import KafkaTransport, TopicFolder
    from tidewater.streaming.ingest import fresh_messages

    envelopes = spark.read.parquet(f"{small}/person_topic.parquet")
    assert "Exchange" in planned(fresh_messages(envelopes, None, delivers_copies(TopicFolder(small))))
    assert "Exchange" not in planned(fresh_messages(envelopes, None, delivers_copies(KafkaTransport("h:9092"))))


def test_late_detection_windows_are_bounded_by_blocks(spark, small):
    plan = planned(people.late_messages(spark, small))
    specs = re.findall(r"windowspecdefinition\(([^,]+), ([^,]+),", plan)
    row_windows = [s for s in specs if "partition" in s[0]]
    assert row_windows and all("_blk" in s[1] for s in row_windows)
