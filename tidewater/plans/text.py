"""Jobs over plain-text lines: tokens and word counts, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import tokenize
from tidewater.operators.words import frequent_words as frequent
from tidewater.operators.words import word_count as count_words
from tidewater.plans.tables import load
from tidewater.sinks.files import BATCH_COLUMN
from tidewater.sources.files import read_text
from tidewater.sources.streams import stream_text
from tidewater.storage import new_run_dir
from tidewater.streaming.history import BatchHistory
from tidewater.streaming.runner import for_each_batch, run_to_end

TABLE = "text_lines"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all lines."""
    return count_words(load(spark, tables_dir, TABLE), "value")


def frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that occur more than once."""
    return frequent(load(spark, tables_dir, TABLE), "value", more_than=1)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty space-separated token, with its 1-based position."""
    return tokenize(load(spark, tables_dir, TABLE), "value", keep=["file", "line_no"])


def tokenize_lines_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of a JVM single-space split: leading and inner empty
    tokens kept, trailing ones dropped."""
    return tokenize(load(spark, tables_dir, TABLE), "value", keep=["file", "line_no"], exact=True)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in a folder, exactly as stored. Folder
    names of the form ``key=value`` add no columns."""
    return read_text(spark, folder).select("value")


def added_counts(counts: DataFrame) -> DataFrame:
    """The counts of several batches, added up per word."""
    return counts.groupBy("word").agg(F.sum("count").alias("count"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def stream_word_count(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                      run_dir: str | None = None) -> DataFrame:
    """A running word count over text files arriving in ``landing_dir``.

    Each batch of the checkpointed stream stores the counts of its own files, and
    the current count of a word is their sum, so a batch costs no more for what came before. A restart
    continues the counts without counting a file twice, since a replayed batch
    replaces its own. Returns the current counts once every file present
    is read. Passing the same ``run_dir`` resumes an earlier run.
    """
    run = run_dir or new_run_dir(spark, "word-stream")
    history = BatchHistory(f"{run}/batch-counts", added_counts)
    lines = stream_text(spark, landing_dir, max_files_per_trigger)
    run_to_end(for_each_batch(lines, lambda batch, batch_id: history.add(count_words(batch, "value"), batch_id),
                              f"{run}/batch-checkpoint"))
    rows = history.read(spark)
    if rows is None:
        return spark.createDataFrame([], "word string, count bigint")
    return added_counts(rows).select("word", "count")


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
WORD_COUNT_REFERENCE_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""
FREQUENT_WORDS_REFERENCE_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
HAVING count(*) > 1
"""
LINE_TOKENS_REFERENCE_SQL = """
SELECT file, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT file, line_no, list_filter(string_split(value, ' '), lambda t: t <> '') AS toks FROM text_lines)
"""
EXACT_LINE_TOKENS_REFERENCE_SQL = """
SELECT file, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (
  SELECT file, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
"""
