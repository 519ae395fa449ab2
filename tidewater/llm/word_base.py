"""Add-one unigram scores of texts from word counts of the whole corpus.

Words are counted over all training texts. The commonest ones, a bounded
number, are sent to every task with their counts; the rare rest of each text is
joined with the full count table, so no word gathers more rows than a rare one has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored
from tidewater.llm.words import blocks

#: Words whose counts every task gets.
COMMON = 200_000
#: Distinct values that a task adds up before it passes their counts on.
GATHERED = 200_000


def tallied(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each ``value`` of integer arrays and ``n``, how often it came; a value may have several rows."""
    values, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def summed():
        found, which = np.unique(np.concatenate(values), return_inverse=True)
        return found, np.bincount(which, np.concatenate(counts), len(found)).astype(np.int64)

    for array in arrays:
        found, n = np.unique(array, return_counts=True)
        values.append(found)
        counts.append(n)
        if sum(map(len, values)) > 2 * GATHERED:
            found, n = summed()
            values, counts = [found], [n]
            if len(found) > GATHERED:
                yield pa.RecordBatch.from_pydict({"value": found, "n": n})
                values, counts = [found[:0]], [n[:0]]
    found, n = summed()
    yield pa.RecordBatch.from_pydict({"value": found, "n": n})


def _count(batches):
    return tallied(texts.word_hashes().view(np.int64) for _, texts in blocks(batches, fold=True))


def word_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Per document of ``docs``: ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens`` and ``base_score``, the sum of log10((c+1) / (N+V+1)) over its tokens."""
    chosen = docs.where(training)
    counts = stored(chosen.select("text").mapInArrow(_count, "value long, n long").groupBy(F.col("value").alias("word")).agg(F.sum("n").alias("n")), "word-counts")
    ends = chosen.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    order = np.argsort(common.word.to_numpy().astype(np.int64).view(np.uint64))
    known, logs = common.word.to_numpy().astype(np.int64).view(np.uint64)[order], np.log10(common.n.to_numpy()[order] + 1.0)

    def split(batches):
        for part, texts in blocks(batches, fold=True):
            words, doc = texts.word_hashes(), texts.doc
            place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            found = known[place] == words if len(known) else np.zeros(len(words), bool)
            ids = part.column("doc_id").to_numpy(False)
            sums = np.bincount(doc[found], logs[place[found]], texts.n) + np.log10(ends + 1.0)
            n_known = np.bincount(doc[found], minlength=texts.n) + (ends > 0)
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "word": pa.nulls(texts.n, pa.int64()), "n_tokens": texts.n_words + 1, "n_known": n_known, "logs": sums})
            rare, times = np.unique(np.stack([doc[~found].astype(np.uint64), words[~found]]), axis=1, return_counts=True)
            if rare.size:
                zero = np.zeros(rare.shape[1], np.int64)
                yield pa.RecordBatch.from_pydict({"doc_id": ids[rare[0].astype(np.int64)], "word": rare[1].view(np.int64), "n_tokens": zero, "n_known": times, "logs": zero.astype(float)})

    parts = docs.select("doc_id", "text").mapInArrow(split, "doc_id long, word long, n_tokens long, n_known long, logs double")
    rare = counts.withColumnRenamed("n", "count")
    met = F.col("word").isNull() | F.col("count").isNotNull()
    logs = F.col("logs") + F.when(F.col("count").isNotNull(), F.col("n_known") * F.log10(F.col("count") + 1)).otherwise(0.0)
    return parts.join(rare, "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(met, F.col("n_known")).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum(logs) - F.sum("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
    )
