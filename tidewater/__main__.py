"""Run one job and write its result.

    python -m tidewater JOB INPUT [--out PATH] [--format parquet] [--show N]
    spark-submit --py-files tidewater.zip tidewater/__main__.py JOB INPUT ...

``INPUT`` is the folder holding the input tables (one Parquet dataset per
table name) or, for jobs that read files, the folder of those files. With
``--out`` the result is written there (failing if it exists); otherwise the
first ``--show`` rows are printed. ``--every`` keeps a streaming job running
on a processing-time trigger.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidewater.plans import documents, orders, people, people_streams, residents, staff, text, trains, users

JOBS = {
    # Person topic, batch.
    "read_person_topic": people.read_person_topic,
    "decode_person_payloads": people.decode_person_payloads,
    "first_person_per_timestamp": people.first_person_per_timestamp,
    "first_person_per_hour": people.first_person_per_hour,
    "number_people_per_timestamp": people.number_people_per_timestamp,
    "mean_salary_per_timestamp": people.mean_salary_per_timestamp,
    "salary_extremes_per_timestamp": people.salary_extremes_per_timestamp,
    "salary_extremes_per_row": people.salary_extremes_per_row,
    "people_by_birth_month": people.people_by_birth_month,
    "hourly_record_counts": people.hourly_record_counts,
    "mean_salary_per_window": people.mean_salary_per_window,
    "approx_distinct_people_per_hour": people.approx_distinct_people_per_hour,
    "approx_salary_median_per_hour": people.approx_salary_median_per_hour,
    "messages_per_partition": people.messages_per_partition,
    "late_messages": people.late_messages,
    "late_share_per_partition_hour": people.late_share_per_partition_hour,
    "topic_text_view": people.topic_text_view,
    "quarantine_bad_payloads": people.quarantine_bad_payloads,
    "quarantine_reason_counts": people.quarantine_reason_counts,
    "delivery_quality_per_partition": people.delivery_quality_per_partition,
    "conform_people_record": people.conform_people_record,
    "append_people_lake": people.append_people_lake,
    "append_people_table": people.append_people_table,
    "append_people_json": people.append_people_json,
    "append_people_csv": people.append_people_csv,
    "append_people_parquet": people.append_people_parquet,
    # Person topic, streaming.
    "ingest_person_topic": people_streams.ingest_person_topic,
    "per_batch_timestamp_report": people_streams.per_batch_timestamp_report,
    "sliding_person_counts": people_streams.sliding_person_counts,
    "latest_record_per_person": people_streams.latest_record_per_person,
    "stream_person_json_lines": people_streams.stream_person_json_lines,
    # Tables.
    "pending_orders": orders.pending_orders,
    "orders_total_above_40": orders.orders_total_above_40,
    "sql_pending_above_40": orders.sql_pending_above_40,
    "derive_number_plus_one": orders.derive_number_plus_one,
    "encode_orders_json": orders.encode_orders_json,
    "preview_first_orders": orders.preview_first_orders,
    "orders_by_status_currency": orders.orders_by_status_currency,
    "status_labels_lookup": orders.status_labels_lookup,
    "export_pending_orders": orders.export_pending_orders,
    "read_orders_csv_inferred": orders.read_orders_csv_inferred,
    "users_id_at_most_20": users.users_id_at_most_20,
    "user_country_counts": users.user_country_counts,
    "convert_users_parquet_to_csv": users.convert_users_parquet_to_csv,
    "read_user_parquet": users.read_user_parquet,
    "cars_with_trains_on_id": trains.cars_with_trains_on_id,
    "cars_with_trains_on_train_id": trains.cars_with_trains_on_train_id,
    "cars_per_direction": trains.cars_per_direction,
    "read_cars_csv_strings": trains.read_cars_csv_strings,
    "stream_cars_csv": trains.stream_cars_csv,
    "residents_with_cities": residents.residents_with_cities,
    "nest_departments_with_staff": staff.nest_departments_with_staff,
    "word_count": text.word_count,
    "frequent_words": text.frequent_words,
    "tokenize_lines": text.tokenize_lines,
    "tokenize_lines_exact": text.tokenize_lines_exact,
    "read_text_lines": text.read_text_lines,
    "stream_word_count": text.stream_word_count,
    # Folders of whole JSON documents.
    "read_json_arrays": documents.read_json_arrays,
    "select_array_column": documents.select_array_column,
    "unnest_keyed_arrays": documents.unnest_keyed_arrays,
    "flatten_color_codes": documents.flatten_color_codes,
    "read_books_catalog": documents.read_books_catalog,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run one tidewater job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder of input tables, or of the files the job reads")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--every", help="streaming jobs: keep running with this trigger interval, "
                                        "for example '1 second', instead of draining and stopping")
    parser.add_argument("--run-dir", help="streaming jobs: the folder of their checkpoint and state; "
                                          "give an earlier run's folder to resume it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.every:
        if "trigger" not in params:
            parser.error(f"{args.job} is not a continuous streaming job")
        kwargs["trigger"] = {"processingTime": args.every}
    if args.run_dir:
        if "run_dir" not in params:
            parser.error(f"{args.job} keeps no run folder")
        kwargs["run_dir"] = args.run_dir
    result = job(spark, args.input, **kwargs)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
