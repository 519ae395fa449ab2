"""Keep documents that read like trusted text rather than like the raw corpus.

Hard rules come first: a document with fewer than 10 words, or with more than
a fifth of its words in repeated five-word windows, fails. The others are
judged by importance: byte trigrams are hashed into buckets, two multinomials
over the buckets are counted over the whole corpus (all documents, and the
trusted ones among them), and a document's score is its log-likelihood ratio
trusted : raw per trigram. Every document at or above the threshold stays.

Trusted documents are those that pass strict checks of their own text: at
least 20 words, under 0.2% symbols, no repeated line or window, and letters
that are mostly lower-case.

Null and empty texts have no words, so they fail the hard rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import documents
from tidewater.llm.words import Texts, blocks, mix

BUCKETS = 1 << 16
#: Least log-likelihood ratio per trigram of a document that stays.
THRESHOLD = -0.25

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Counts per text that the hard rules use."""
    n = texts.n
    doc, line = texts.lines()
    distinct = np.unique(np.stack([doc.astype(np.uint64), line]), axis=1)[0] if len(doc) else doc
    first, window = texts.windows(5)
    window = window ^ mix(texts.doc[first])
    order = np.sort(window)
    again = order[1:][order[1:] == order[:-1]]
    covered = np.zeros(len(texts.starts), bool)
    if len(again):
        repeated = first[np.isin(window, again)]
        for k in range(5):
            covered[repeated + k] = True
    return {
        "n_words": texts.n_words,
        "word_chars": texts.per_text(texts.is_word & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(doc, minlength=n) - np.bincount(distinct.astype(np.int64), minlength=n),
        "n_repeat_words": np.bincount(texts.doc[covered], minlength=n),
    }


def failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def trusted(texts: Texts, counts: dict[str, np.ndarray]) -> np.ndarray:
    return (
        (counts["n_words"] >= 20)
        & (1000 * counts["n_symbols"] <= 2 * counts["word_chars"])
        & (counts["n_dup_lines"] == 0)
        & (counts["n_repeat_words"] == 0)
        & (4 * texts.per_text(_UPPER[texts.data]) <= counts["word_chars"])
    )


def trigram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram that starts at each byte, and whether it lies
    within one text. None begins in the last two bytes of a text."""
    within = np.ones(len(texts.data), bool)
    for back in (1, 2):
        last = texts.edges[1:] - back
        within[last[last >= texts.edges[:-1]]] = False
    data = np.concatenate([texts.data, np.zeros(2, np.uint8)]).astype(np.uint32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16), within


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for _, texts in blocks(batches):
        buckets, within = trigram_buckets(texts)
        raw += np.bincount(buckets[within], minlength=BUCKETS)
        chosen = np.repeat(trusted(texts, text_counts(texts)), np.diff(texts.edges))
        good += np.bincount(buckets[chosen & within], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "raw": raw[used], "good": good[used]})


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Per bucket, log of its share in trusted text over its share in all text."""
    counted = docs.select("text").mapInArrow(_count, "bucket int, raw long, good long")
    counts = np.zeros((2, BUCKETS))
    for row in counted.groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect():  # BUCKETS rows at most
        counts[:, row[0]] = row[1:]
    if not counts[1].any():
        return np.zeros(BUCKETS)
    raw, good = (counts + 1) / (counts.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(good / raw)


def _judge(texts: Texts, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    counts = text_counts(texts)
    buckets, within = trigram_buckets(texts)
    # Whole numbers add up to the same sum whatever texts come before.
    parts = np.where(within, np.rint(ratios * 2.0**32).astype(np.int64)[buckets], 0)
    score = texts.per_text(parts) / 2.0**32 / np.maximum(1, np.diff(texts.edges) - 2)
    fails = failed(counts)
    return counts | {"base_failed": fails, "kept": ~fails & (score >= threshold), "log_ratio": score}


def judged(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: its counts, score and whether it stays."""
    ratios = log_ratios(docs)

    def judge(batches):
        for part, texts in blocks(batches):
            verdict = _judge(texts, ratios, threshold)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, verdict.values())], ["doc_id", *verdict])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, SCHEMA)


def good_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    ratios = log_ratios(docs)

    def keep(batches):
        for part, texts in blocks(batches):
            yield part.filter(pa.array(_judge(texts, ratios, threshold)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its rule counts and verdict."""
    return judged(documents(spark, tables))
