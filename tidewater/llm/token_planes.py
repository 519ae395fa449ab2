"""Store the token ids of a corpus as compressed byte planes.

The ids of documents in ascending ``doc_id`` order, each closed by an end id,
form one sequence. It is kept in a Parquet dataset of chunks, one row each:

* ``shard`` and ``chunk``: the file and the row within it, in sequence order;
* ``start``: ids of the shard before the chunk;
* ``doc_ids`` and ``lengths``: the documents of the chunk and their ids;
* ``plane_sizes`` and ``planes``: the ids in blocks of ``BLOCK``, each
  transposed into its four byte planes, which are compressed with zstandard
  and follow one another; the sizes say where each plane ends.

All columns but ``planes`` are the chunk index: readers find a document by
them without touching its ids. Planes of high bytes are nearly constant, so
they take hardly any room. Chunks hold whole documents, so any chunk can be decoded alone.
Null texts count as empty. Documents without ``doc_id`` come first.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.frames import documents
from tidewater.llm.pieces import PieceEncoder, tokenizer_file
from tidewater.storage import new_run_dir

BLOCK = 1 << 16
#: A chunk is closed by the document that fills this many ids.
CHUNK = 1 << 20
END_ID = 0

CHUNKS = "shard int, chunk int, start long, doc_ids array<long>, lengths array<long>, plane_sizes array<int>, planes binary"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of ids, block by block, low bytes first."""
    compress = zstandard.ZstdCompressor(level=3).compress
    cut = (ids[at : at + BLOCK].astype("<u4") for at in range(0, len(ids), BLOCK))
    return [compress(plane.tobytes()) for block in cut for plane in block.view(np.uint8).reshape(-1, 4).T]


def from_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``to_planes`` stored."""
    decompress, ends = zstandard.ZstdDecompressor().decompress, np.cumsum(sizes).tolist()
    bytes_of = [np.frombuffer(decompress(planes[end - size : end]), np.uint8) for end, size in zip(ends, sizes, strict=True)]
    blocks = [np.stack(bytes_of[k : k + 4], axis=1).reshape(-1).view("<u4") for k in range(0, len(bytes_of), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class RowEncoder(PieceEncoder):
    """An encoder by the tokenizer ``file``. Pieces that begin with a space
    and a letter or digit are encoded ``at_once`` in a row, and the ids
    dealt back by the bytes that they stand for."""

    def __init__(self, file: str, at_once: int = 2000):
        self.tokenizer, self.at_once = Tokenizer.from_str(file), at_once
        added = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.n_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():  # a character stands for a byte
            self.n_bytes[i] = len(added[i].encode() if i in added else token)
        super().__init__(lambda pieces: [*map(self._ids, pieces)], [*added.values()])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)

    def encode_in_a_row(self, pieces: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        joins = np.fromiter((piece[0] == " " and piece[1:2].isalnum() for piece in pieces), bool, len(pieces))
        # Each part is encoded by itself: a single piece, or many that join.
        parts = [np.array([i]) for i in np.flatnonzero(~joins)]
        joined = np.flatnonzero(joins)
        parts += [joined[k : k + self.at_once] for k in range(0, len(joined), self.at_once)]
        ids = [self._ids("".join([pieces[i] for i in part.tolist()])) for part in parts]
        ids, order = np.concatenate(ids), np.concatenate(parts)
        stops = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(sizes[order])) + 1
        begins, lengths = np.empty_like(sizes), np.empty_like(sizes)
        begins[order] = np.append(0, stops[:-1])
        lengths[order] = np.diff(stops, prepend=0)
        return ids, begins, lengths


@lru_cache(maxsize=1)
def row_encoder(file: str) -> RowEncoder:
    """The encoder of this process: pieces that one task has met are known to the next."""
    return RowEncoder(file)


def write_ids(docs: DataFrame, path: str, file: str, end_id: int = END_ID) -> None:
    """Encode the texts of ``docs`` with the tokenizer ``file`` and store their ids at ``path``."""

    def pack(batches):
        shard, chunk, start, size, held = TaskContext.get().partitionId(), 0, 0, 0, []

        def row():
            planes = to_planes(np.concatenate([ids for _, ids in held]))
            values = shard, chunk, start, [i for i, _ in held], [len(ids) for _, ids in held], [*map(len, planes)], b"".join(planes)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        names = ["shard", "chunk", "start", "doc_ids", "lengths", "plane_sizes", "planes"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        for part, texts in row_encoder(file).of_texts(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                held.append((doc_id, np.append(ids, np.uint32(end_id))))
                size += len(held[-1][1])
                if size >= CHUNK:
                    yield row()
                    chunk, start, size, held = chunk + 1, start + size, 0, []
        if held:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(pack, CHUNKS).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored at ``path``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``, over its ids as
    little-endian 32-bit integers."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))  # one row a file

    def unpack(batches):
        for batch in batches:
            for chunk in (row for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
                ids, lengths = from_planes(chunk["plane_sizes"], chunk["planes"]), np.asarray(chunk["lengths"])
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end].tobytes()) for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                starts = chunk["start"] + ends - lengths
                columns = [pa.array(chunk["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = chunks.join(F.broadcast(shards), "shard")
    placed = placed.select((F.col("start") + F.col("shard_start")).alias("start"), "doc_ids", "lengths", "plane_sizes", "planes")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_document_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as read back from the stored ids of the corpus."""
    path = new_run_dir(spark, "token-ids")
    write_ids(documents(spark, tables), path, tokenizer_file())
    return read_ids(spark, path)
