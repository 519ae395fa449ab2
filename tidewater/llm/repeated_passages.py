"""Remove passages that repeat anywhere in a corpus.

A passage repeats when a window of ``window`` words also starts somewhere else, in
another text or the same one. Every word that such a window covers goes. Windows
are counted as super-k-mers, many at a time:

1. The minimiser of a window is the smallest hash of the short word sequences in it.
   Neighbouring windows mostly share theirs; they travel together, packed as one string,
   to the bucket of that minimiser. Equal windows have equal minimisers, so they meet there.
   The string holds a 64-bit hash of each window, half the size of the words themselves.
2. A bucket sorts the windows of its strings; equal neighbours repeat. Only windows with one
   minimiser are compared, so a chance match of hashes is next to impossible at any size.
3. A bucket with very many strings, as a passage copied into a large share of the texts
   gives, is dealt over several tasks. Windows that one of them saw only once are
   counted once more across these tasks.

Null and empty texts have no words. Rows are told apart by ``doc_id`` and text, so null
and shared ids do no harm; a repeated row repeats its own windows. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import documents, stored
from tidewater.llm.word_base import tallied
from tidewater.llm.words import BLOCK_BYTES, Texts, blocks, mix

WINDOW = 35
#: Words of the sequences among which a window's minimiser is chosen.
SEQUENCE = 3
#: Strings that one task compares at once; a bucket with more is dealt over several tasks...
BUCKET_STRINGS = 5_000
#: ...unless more buckets than this would be.
DEALT_BUCKETS = 1_000_000

STRINGS = "minimiser long, deal int, doc_id long, text_key long, start int, windows binary"
FOUND = "doc_id long, text_key long, start int, stop int, minimiser long, window long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _super_windows(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every window, the first windows of runs that share a minimiser, and these minimisers."""
    n = len(texts.starts)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, hashes = texts.windows(SEQUENCE)
    order = np.full(n - SEQUENCE + 1, np.iinfo(np.uint64).max)
    order[first] = hashes
    least = _sliding_min(order, window - SEQUENCE + 1)
    begin = np.flatnonzero(texts.doc[: n - window + 1] == texts.doc[window - 1 :])
    least = least[begin]
    new = np.append(True, (least[1:] != least[:-1]) | (begin[1:] != begin[:-1] + 1))[: len(begin)]
    return begin, np.flatnonzero(new), least[new].view(np.int64)


def _runs(flags: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of neighbouring flags within a group."""
    at = np.flatnonzero(flags)
    apart = (at[1:] != at[:-1] + 1) | (group[at[1:]] != group[at[:-1]])
    return at[np.append(True, apart)[: len(at)]], at[np.append(apart, True)[: len(at)]]


def crowded_buckets(docs: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimisers with too many strings for one task, in order, and over how many tasks each is dealt."""
    count = lambda batches: tallied(_super_windows(texts, window)[2] for _, texts in blocks(batches))
    counts = stored(docs.select("text").mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")), "minimisers")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    limit = max(BUCKET_STRINGS, total // DEALT_BUCKETS)
    crowded = counts.where(F.col("n") > limit).orderBy("value").toPandas()
    return crowded["value"].to_numpy(np.int64), -(-crowded["n"].to_numpy(np.int64) // limit)


def _strings(window: int, crowded: np.ndarray, deals: np.ndarray):
    """The super-k-mers of all texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            begin, runs, minimiser = _super_windows(texts, window)
            if not len(begin):
                continue
            word, first_word = begin[runs], np.cumsum(texts.n_words) - texts.n_words
            doc = texts.doc[word]
            deal = np.zeros(len(runs), np.int64)
            if len(crowded):
                place = np.minimum(np.searchsorted(crowded, minimiser), len(crowded) - 1)
                among = mix(texts.starts[word] + (doc << 32)) % deals[place].astype(np.uint64) + np.uint64(1)
                deal = np.where(crowded[place] == minimiser, among.astype(np.int64), 0)
            edges = pa.py_buffer(np.append(runs, len(begin)).astype(np.int32) * np.int32(8))
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(runs), [None, edges, pa.py_buffer(texts.windows(window)[1])])
            yield pa.RecordBatch.from_arrays([
                pa.array(minimiser), pa.array(deal.astype(np.int32)), part.column("doc_id").take(pa.array(doc)),
                part.column("text_key").take(pa.array(doc)), pa.array((word - first_word[doc]).astype(np.int32)), packed,
            ], ["minimiser", "deal", "doc_id", "text_key", "start", "windows"])

    return cut


def _repeats(window: int):
    """Per bucket: the places of windows that it holds more than once. Of dealt buckets also
    each distinct ``window``, since another task may hold it too: with its place if it came once."""

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        minimiser, deal, start = (rows[c].to_numpy() for c in ("minimiser", "deal", "start"))
        new = np.append(True, (minimiser[1:] != minimiser[:-1]) | (deal[1:] != deal[:-1]))
        packed = rows["windows"].to_pylist()
        sizes = np.array([len(p) // 8 for p in packed])
        windows, row = np.frombuffer(b"".join(packed), np.uint64), np.repeat(np.arange(len(sizes)), sizes)
        place = start[row] + np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
        key = mix(windows ^ mix(np.cumsum(new)[row]))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order] = np.append(same, False) | np.append(False, same)

        def found(at, stop, window_of=None):
            r = pa.array(row[at])
            none = pa.nulls(len(at), pa.int64())
            return pa.RecordBatch.from_arrays([
                rows["doc_id"].combine_chunks().take(r), rows["text_key"].combine_chunks().take(r), pa.array(place[at].astype(np.int32)),
                pa.array(stop.astype(np.int32)), none if window_of is None else pa.array(minimiser[row[at]]),
                none if window_of is None else pa.array(windows[at].view(np.int64)),
            ], ["doc_id", "text_key", "start", "stop", "minimiser", "window"])

        begin, last = _runs(again, row)
        yield found(begin, place[last] + window)
        head = np.zeros(len(key), bool)
        head[order] = np.append(True, ~same)[: len(key)]
        shown = np.flatnonzero(head & (deal[row] > 0))
        # A window that is settled here only tells the others that it exists.
        yield found(shown, np.where(again[shown], -1, place[shown] + window), True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > 4 * BLOCK_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                minimiser, deal = rows["minimiser"].to_numpy(), rows["deal"].to_numpy()
                other = np.flatnonzero((minimiser != minimiser[-1]) | (deal != deal[-1]))
                if len(other):
                    yield from compared(rows.slice(0, other[-1] + 1))
                    held = rows.slice(other[-1] + 1).to_batches()
                    size = sum(b.nbytes for b in held)
        if size:
            yield from compared(pa.Table.from_batches(held).combine_chunks())

    return compare


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``start`` and ``stop`` (exclusive) of stretches of words that repeated windows cover,
    per ``doc_id`` and ``text_key``. Stretches may overlap."""
    crowded = crowded_buckets(docs, window)
    strings = docs.mapInArrow(_strings(window, *crowded), STRINGS)
    buckets = strings.repartition("minimiser", "deal").sortWithinPartitions("minimiser", "deal")
    found = stored(buckets.mapInArrow(_repeats(window), FOUND), "repeats")
    spans = found.where("window is null").select("doc_id", "text_key", "start", "stop")
    if not len(crowded[0]):
        return spans
    place = F.struct("doc_id", "text_key", "start", "stop")
    shown = found.where("window is not null").groupBy("minimiser", "window").agg(F.collect_list(place).alias("places"))
    return spans.unionByName(shown.where("size(places) > 1").select(F.inline("places")).where("stop >= 0"))


def _without(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            spans = part.column("spans")
            doc = np.repeat(np.arange(texts.n), spans.value_lengths().fill_null(0).to_numpy(False))
            flat, first_word = spans.flatten(), np.cumsum(texts.n_words) - texts.n_words
            change = np.zeros(len(texts.starts) + 1, np.int64)
            np.add.at(change, first_word[doc] + flat.field("start").to_numpy(False), 1)
            np.add.at(change, first_word[doc] + flat.field("stop").to_numpy(False), -1)
            kept = np.cumsum(change)[:-1] == 0
            n_kept = np.bincount(texts.doc[kept], minlength=texts.n)
            # Each kept word stays with the space after it, but for the last of its text.
            begins = np.zeros(len(texts.data) + 1, np.int64)
            begins[texts.starts] = 1
            word = np.cumsum(begins)[:-1] - 1
            stays = texts.is_word & kept[np.maximum(word, 0)] if len(kept) else texts.is_word
            data = np.where(texts.is_word, texts.data, np.uint8(0x20))
            after = np.flatnonzero(stays[:-1] & ~texts.is_word[1:]) + 1
            last = np.full(texts.n, -1)
            last[texts.doc[kept]] = np.flatnonzero(kept)
            after = after[(word[after - 1] != last[texts.doc[word[after - 1]]])] if len(after) else after
            stays[after] = True
            edges = np.append(0, np.cumsum(texts.per_text(stays)))
            left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), texts.n, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data[stays])])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts.n_words), pa.array(texts.n_words - n_kept), left.cast(pa.large_string()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return keep


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that are left, joined by one space."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    spans = repeated_spans(docs, window).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    spans = spans.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    # Documents with repeats grow with the corpus, so both sides are shuffled at every size.
    spans = spans.hint("merge")
    rows = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(_without(window), "doc_id long, n_words long, n_removed long, text string")


def strip_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    return without_repeats(documents(spark, tables)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
