"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.storage import new_run_dir

#: Word of a text: a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Most rows of ids and counts (about 40 bytes each) that a join sends to every task.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps neither
    repeat its work nor depend on the executors that did it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast when
    its rows are few enough; otherwise the join shuffles both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


#: The column that tells the rows of a table apart.
ROW_ID = "_row_id"


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row_id``: the ``doc_id`` where only one text has it, else a hash of
    id and text from 2**62 up. So null and shared ids cost no document; rows equal in both are one document."""
    texts = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    shared = texts.where("low != high or doc_id is null").select(F.col("doc_id").alias("_shared"), F.lit(True).alias("_found"))
    shared = stored(shared, "shared-ids")
    own = F.col("doc_id").cast("long")
    if shared.isEmpty():
        return docs.withColumn(ROW_ID, own)
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(2**62)
    rows = docs.join(narrow(shared), F.col("doc_id").eqNullSafe(F.col("_shared")), "left")
    return rows.withColumn(ROW_ID, F.when(F.col("_found"), hashed).otherwise(own)).drop("_shared", "_found")


def one_row_per_text(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs``, told apart, whose document stays, without their ``_row_id``.

    ``verdicts`` has ``doc_id``, a ``_row_id`` of ``docs``, and ``kept``, one row per
    row of ``docs``. Of rows that repeat one document, one stays.
    """
    verdicts = stored(verdicts.select(F.col("doc_id").alias(ROW_ID), "kept"), "verdicts")
    dropped = stored(verdicts.where("not kept").select(ROW_ID).distinct(), "dropped")
    rest = docs.join(narrow(dropped), ROW_ID, "left_anti")
    repeated = stored(verdicts.where("kept").groupBy(ROW_ID).count().where("count > 1").select(ROW_ID), "repeated")
    if repeated.isEmpty():
        return rest.drop(ROW_ID)
    repeated = narrow(repeated)
    single = rest.join(repeated, ROW_ID, "left_anti")
    return single.unionByName(rest.join(repeated, ROW_ID, "left_semi").dropDuplicates([ROW_ID])).drop(ROW_ID)
