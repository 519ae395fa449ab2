"""Drop documents whose text was seen before, by a persistent digest index.

Texts are equal when they are identical after lower-casing A-Z; null counts
as empty. The index is a table of one row per distinct text, bucketed and
sorted by digest. Each delivery of documents is reduced to its distinct
digests, sort-merge anti-joined against the index without moving the index,
and what is new is appended. Adding a delivery again, after a failure for
example, changes nothing.

Within one corpus the largest ``doc_id`` of equal texts stays, so documents
are delivered from the largest id down. Repeats of one row count as copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import ROW_ID, documents, one_row_per_text, stored, told_apart
from tidewater.storage import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: str = "text"):
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), 256))


class DigestIndex:
    """Distinct texts seen so far: ``digest`` and the ``keep_id`` of the
    document that stays. An index at an existing ``path`` is continued; its
    bucket count must be the one it was made with."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, delivery: DataFrame) -> None:
        """Append the texts of ``delivery`` (``doc_id``, ``digest``) that are new."""
        distinct = delivery.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        fresh = distinct.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)

    def rows(self) -> DataFrame:
        """The index as plain files, so joins on it can split skewed keys."""
        return self.spark.read.schema("digest binary, keep_id long").parquet(self.path)


def find_copies(docs: DataFrame, index: DigestIndex | None = None, deliveries: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. With an index that holds earlier corpora,
    ``keep_id`` may name a document of those."""
    spark = docs.sparkSession
    index = index or DigestIndex(spark, new_run_dir(spark, "digest-index"))
    digests = stored(docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest")), "digests")
    low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = ((high or 0) - (low or 0)) // deliveries + 1
    number = F.coalesce(F.expr(f"({high or 0}L - doc_id) div {width}L"), F.lit(deliveries - 1))
    for k in range(deliveries):
        index.add(digests.where(number == k))
    groups = digests.groupBy("digest").agg(F.count("*").alias("group_size")).join(index.rows(), "digest")
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text stays, with all their columns."""
    docs = told_apart(docs)
    return one_row_per_text(docs, find_copies(docs.select(F.col(ROW_ID).alias("doc_id"), "text")))


def find_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return find_copies(documents(spark, tables))
