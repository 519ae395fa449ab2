"""Prepare a training corpus from raw documents.

Poor documents go, then exact copies, then near-duplicates; what is left is
mixed by source into training order and encoded as token ids. Each stage's
result is written to the shared folder and read back by the next, so a stage
that fails can be run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.bpe_automaton import encoded
from tidewater.llm.exact_dedup import distinct_documents
from tidewater.llm.frames import documents, stored
from tidewater.llm.mixing import placed_documents
from tidewater.llm.near_duplicates import one_per_group
from tidewater.llm.pieces import tokenizer_file
from tidewater.llm.quality_rules import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each distinct text."""
    return distinct_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents in training order, repeated as their source's weight asks, with their ``position`` in it."""
    return placed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of the documents, with the ``position`` that puts them in training order."""
    return encoded(docs, tokenizer_file(), "position")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The result of all stages on the documents in ``tables``."""
    docs = documents(spark, tables)
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables), f"corpus-stage-{number}")
    return docs
