"""Join near-duplicate documents by the Jaccard similarity of their shingles.

Texts are compared as sets of five-word shingles, after lower-casing A-Z. Two
documents link when their sets are at least 80% alike. The result is exact;
each step only rules out what cannot link.

1. Documents with equal sets become one.
2. A document with more than a fifth of shingles that no other text has
   cannot link. Shingles of one part of the hash range are matched across the corpus
   to count them; most documents end here.
3. Of the others, two can link only if they share one of their rarest
   shingles. Documents connected by these form families.
4. Each family is searched by overlap: for a document, the inverted lists of
   its shingles are divided; the short ones are merged to find documents that occur
   often enough, and these are looked up in the long ones by binary search
   (DivideSkip). Links are counted where they are found, since a family may have
   as many as pairs of documents. Families with many
   shingles are searched in pairs of blocks, so no task holds more than two.
5. The links' connected components are the groups of near-duplicates.

Null and empty texts have no shingles and link with nothing. Rows without
``doc_id`` are left out, and rows that repeat one count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.frames import ROW_ID, documents, narrow, one_row_per_text, stored, told_apart
from tidewater.llm.words import blocks, mix

WORDS = 5
#: The shingles of larger sets are matched in this share of the hash range.
MATCHED_SHARE = 0.4
#: Sets up to this size are matched whole.
SMALL_SET = 64
#: Shingles of the documents in one block of a family.
BLOCK_SHINGLES = 1 << 20
#: Inverted lists from this length on may be left to binary search.
LONG_LIST = 32

#: What tasks send each other, packed: a part's documents with a value each (shingle or count), and totals.
PARTS = "part int, doc_ids binary, hashes binary, totals binary"
TOTALS = ["doc_id", "n_shingles", "matched", "shared", "sum_a", "sum_b"]


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      ["part", "doc_ids", "hashes", "totals"])


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, values and totals of each part. The rows come sorted by part."""
    rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True))
    for _, own in groupby(rows, key=itemgetter(0)):
        _, owners, values, totals = zip(*own, strict=True)
        totals = [np.frombuffer(t, np.int64).reshape(len(TOTALS), -1) for t in totals if t]
        yield (np.frombuffer(b"".join(owners), np.int64), np.frombuffer(b"".join(values), np.uint64),
               np.concatenate([np.zeros((len(TOTALS), 0), np.int64), *totals], axis=1))


def _parts(n_parts: int):
    """Per block of texts: its shingles by hash part, each with its document,
    or -1 when several documents of the block have it; and what is known of
    the documents already."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, fold=True):
            ids = part.column("doc_id").to_numpy(False).astype(np.int64)
            doc, hashes = texts.shingles(WORDS)
            sizes = np.bincount(doc, minlength=texts.n)
            sums = np.zeros((2, texts.n), np.uint64)
            begin = np.flatnonzero(sizes)
            for row, values in zip(sums, (hashes, mix(hashes)), strict=True):
                if len(begin):
                    row[begin] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[begin])
            within = (hashes < np.uint64(int(MATCHED_SHARE * 2**64))) | (sizes[doc] <= SMALL_SET)
            # Sets just under the bound may link with sets above it, so they are judged by the same share.
            judged = (hashes < np.uint64(int(MATCHED_SHARE * 2**64))) | (sizes[doc] <= SMALL_SET * 4 // 5)
            doc, hashes, judged = doc[within], hashes[within], judged[within]
            order = np.argsort(hashes)
            doc, hashes, judged = doc[order], hashes[order], judged[order]
            new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
            alone = new & np.append(new[1:], True)[: len(hashes)]
            totals = np.stack([ids, sizes, np.bincount(doc[judged], minlength=texts.n), np.bincount(doc[judged & ~alone], minlength=texts.n), *sums.view(np.int64)])
            # Only judged shingles count for their document; the others are there to be met.
            owner = np.where(alone & judged, ids[doc], -1)[new]
            hashes = hashes[new]
            target = (mix(hashes) % np.uint64(n_parts)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            edges = np.searchsorted(target[order], np.arange(n_parts + 1))
            rows = [(p, owner[order[a:b]].tobytes(), hashes[order[a:b]].tobytes(), b"")
                    for p, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)) if b > a]
            rows.append((int(ids[0] % n_parts), b"", b"", totals.tobytes()))
            yield _packed(rows)

    return split


def _count_shared(n_parts: int):
    """Per part of the hash range: how many of its shingles each document
    shares, sent to the document's own part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner, hashes, totals in _by_part(batches):
            order = np.argsort(hashes)
            owner, hashes = owner[order], hashes[order]
            same = hashes[1:] == hashes[:-1]
            met = (np.append(same, False) | np.append(False, same))[: len(owner)]
            ids, counts = np.unique(owner[met & (owner >= 0)], return_counts=True)
            for part in range(n_parts):
                own, known = ids % n_parts == part, totals[:, totals[0] % n_parts == part]
                if own.any() or known.size:
                    yield _packed([(part, ids[own].tobytes(), counts[own].astype(np.uint64).tobytes(), known.tobytes())])

    return count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of totals per document."""
    for owner, counts, totals in _by_part(batches):
        ids, first = np.unique(totals[0], return_index=True)
        totals = totals[:, first]
        totals[3] += np.bincount(np.searchsorted(ids, owner), counts, len(ids)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in totals], TOTALS)


def profiles(docs: DataFrame) -> DataFrame:
    """Per document: set size, two sums that stand for the set, and whether it
    ``may_link``."""
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lambda df: df.repartition(n_parts, "part").sortWithinPartitions("part")
    shared = dealt(docs.mapInArrow(_parts(n_parts), PARTS)).mapInArrow(_count_shared(n_parts), PARTS)
    counted = dealt(shared).mapInArrow(_add_up, ", ".join(f"{c} long" for c in TOTALS))
    may_link = (F.col("n_shingles") > 0) & (F.col("matched") - F.col("shared") <= F.floor(F.col("n_shingles") / 5))
    return counted.withColumn("may_link", may_link).drop("matched", "shared")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in blocks(batches, fold=True):
        doc, hashes = texts.shingles(WORDS)
        ends = np.searchsorted(doc, np.arange(texts.n), "right")
        sets = pa.array([np.sort(x) for x in np.split(hashes.view(np.int64), ends[:-1])], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "shingles"])


def families(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``family`` of the documents that share one of their rarest shingles."""
    postings = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = postings.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    rarest = Window.partitionBy("doc_id").orderBy("df", "shingle")
    ranked = postings.join(common, "shingle").withColumn("rank", F.row_number().over(rarest))
    alone = F.col("n") - F.count("*").over(Window.partitionBy("doc_id"))
    keys = stored(ranked.withColumn("alone", alone).where("rank + alone <= floor(n / 5) + 1").select("doc_id", "shingle"), "keys")
    first = keys.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    found = stored(components(keys.join(first, "shingle").select(F.col("doc_id").alias("a"), "b")), "families")
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).union(found.select("component", "component").distinct())


def linked(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the first set that it is connected with by links, found by
    overlap, and how many documents it links with, when each set stands for
    ``copies`` documents. With ``side``, only sets of different sides are compared."""
    sizes = np.array([len(s) for s in sets])
    by_size = np.argsort(sizes, kind="stable")
    sizes, copies = sizes[by_size], copies[by_size]
    side = None if side is None else side[by_size]
    _, which = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)
    order = np.argsort(which, kind="stable")
    members = np.repeat(np.arange(len(sets)), sizes)[order]
    list_ends = np.cumsum(np.bincount(which))
    own = np.split(which, np.cumsum(sizes)[:-1])
    root, n_links = np.arange(len(sets)), np.zeros(len(sets), np.int64)

    for x in range(1, len(sets)):
        least = -(-4 * sizes[x] // 5)
        low = np.searchsorted(sizes, least)
        ends = list_ends[own[x]]
        lists = [members[a:b] for a, b in zip(np.where(own[x] > 0, list_ends[own[x] - 1], 0).tolist(), ends.tolist(), strict=True)]
        lists.sort(key=len)
        n_long = min(least - 1, sum(len(item) >= LONG_LIST for item in lists))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = np.concatenate(short)
        count = np.bincount(merged[(merged >= low) & (merged < x)], minlength=x)
        candidates = np.flatnonzero(count >= least - n_long)
        if side is not None:
            candidates = candidates[side[candidates] != side[x]]
        if not len(candidates):
            continue
        overlap = count[candidates]
        # Reading a list through is quicker than looking up many candidates in it.
        read = sum(len(item) < 8 * len(candidates) for item in long)
        if read:
            overlap += np.bincount(np.concatenate(long[:read]), minlength=len(sets))[candidates]
        for item in long[read:]:
            overlap += item[np.minimum(np.searchsorted(item, candidates), len(item) - 1)] == candidates
        found = candidates[9 * overlap >= 4 * (sizes[candidates] + sizes[x])]
        n_links[x] += copies[found].sum()
        n_links[found] += copies[x]
        for other in np.unique(root[found]).tolist():
            root[root == max(other, root[x])] = min(other, root[x])
    first, total = np.empty_like(root), np.empty_like(n_links)
    first[by_size], total[by_size] = by_size[root], n_links
    return first, total


def _search(table: pa.Table) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    sets = [np.asarray(s) for s in table.column("shingles").to_numpy()]
    two_blocks = table.column("i")[0] != table.column("j")[0]
    first, n_links = linked(sets, table.column("copies").to_numpy(), table.column("block").to_numpy() if two_blocks else None)
    return pa.table({"a": ids, "b": ids[first], "n_links": n_links})


def links(sets: DataFrame, grouped: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the near-duplicates of each family, and
    ``n_links``, the documents that ``a`` was found to link with; to be added up over its rows."""
    size = F.size("shingles").cast("long")
    members = sets.join(grouped, "doc_id")
    wide = members.groupBy("family").agg(F.ceil(F.sum(size) / BLOCK_SHINGLES).alias("n_blocks"))
    members = members.join(wide, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    pairs = members.select("*", other).select("doc_id", "shingles", "copies", "family", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return pairs.groupBy("family", "i", "j").applyInArrow(_search, "a long, b long, n_links long").where("a != b or n_links > 0")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, the
    smallest ``doc_id`` reachable by links, itself included, and ``n_links``, the
    number of other documents that it links with."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    profile = stored(profiles(docs), "profiles")
    same = ["n_shingles", "sum_a", "sum_b"]
    groups = profile.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"), F.min_by("may_link", "doc_id").alias("may_link"), F.count("*").alias("copies"))
    groups = stored(groups, "equal-sets")
    candidates = stored(groups.where("may_link").select(F.col("first_id").alias("doc_id"), "copies"), "candidates")
    sets = stored(docs.join(narrow(candidates), "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_sets, "doc_id long, shingles array<long>"), "sets")
    found = stored(links(sets.join(narrow(candidates), "doc_id"), families(sets)), "links")
    near = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("near"))
    groups = groups.join(components(found.select("a", "b")).withColumnRenamed("node", "first_id"), "first_id", "left").join(near, "first_id", "left")
    # Documents with equal sets link with each other, too.
    n_links = F.col("copies") - 1 + F.coalesce("near", F.lit(0))
    groups = groups.select(*same, F.coalesce("component", "first_id").alias("component_id"), n_links.alias("n_links"))
    return profile.join(groups, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of near-duplicates."""
    docs = told_apart(docs)
    found = near_duplicates(docs.select(F.col(ROW_ID).alias("doc_id"), "text"))
    return one_row_per_text(docs, found.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(documents(spark, tables))
