"""Score the quality of texts from the company that their words keep.

Words share hashed slots. Each slot has a sparse random index vector, and
its context vector is the sum of the index vectors of its neighbours over the whole
corpus (random indexing). A document is the mean of the vectors of its words.
A two-layer network learns labels from these, on a bounded sample of labelled
documents, and a temperature fitted on a part that it did not learn from calibrates its probabilities.

Documents whose ``crc32(doc_id) % 4`` is 2 are held out: their labels are
never read. Null and empty texts have a vector of zeros and are scored like others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import documents
from tidewater.llm.words import blocks, mix

SLOTS, DIMENSIONS, NONZERO, NEIGHBOURS = 1 << 14, 32, 4, 2
#: Rows of the context table that are summed together.
SLICES = 16
#: Most labelled documents that the network learns from.
SAMPLE = 20_000
HIDDEN = 32
GOOD = 0.7


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per slot, the places of its index vector's nonzero values, and their signs."""
    bits = mix(np.arange(SLOTS * NONZERO, dtype=np.uint64)).reshape(SLOTS, NONZERO)
    return (bits % np.uint64(DIMENSIONS)).astype(np.int64), np.where(bits >> np.uint64(63), 1.0, -1.0)


def _contexts(batches):
    places, signs = index_vectors()
    table = np.zeros(SLOTS * DIMENSIONS)
    for _, texts in blocks(batches):
        slot = (texts.word_hashes() % np.uint64(SLOTS)).astype(np.int64)
        for step in range(1, NEIGHBOURS + 1):
            near = texts.doc[step:] == texts.doc[:-step]
            left, right = slot[:-step][near], slot[step:][near]
            for word, other in ((left, right), (right, left)):
                for k in range(NONZERO):
                    table += np.bincount(word * DIMENSIONS + places[other, k], signs[other, k], len(table))
    rows = [part.astype(np.int32).tobytes() for part in np.split(table, SLICES)]
    yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "sums": rows})


def _add_slices(batches):
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            total[row["slice"]] = total.get(row["slice"], 0) + np.frombuffer(row["sums"], np.int32).astype(np.int64)
    if total:
        yield pa.RecordBatch.from_pydict({"slice": pa.array([*total], pa.int32()), "sums": [t.tobytes() for t in total.values()]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Per slot, its context vector and its own index vector, both of length 1."""
    schema = "slice int, sums binary"
    summed = docs.select("text").mapInArrow(_contexts, schema).repartition(SLICES, "slice").mapInArrow(_add_slices, schema)
    parts = {row["slice"]: np.frombuffer(row["sums"], np.int64) for row in summed.collect()}  # SLICES rows
    context = np.concatenate([parts.get(k, np.zeros(SLOTS * DIMENSIONS // SLICES)) for k in range(SLICES)]).reshape(SLOTS, DIMENSIONS)
    own = np.zeros((SLOTS, DIMENSIONS))
    places, signs = index_vectors()
    np.add.at(own, (np.arange(SLOTS)[:, None], places), signs)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    return np.hstack([unit(context), unit(own)]).astype(np.float32)


def pooled(texts, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text."""
    slot = (texts.word_hashes() % np.uint64(SLOTS)).astype(np.int64)
    result = np.zeros((texts.n, vectors.shape[1]), np.float32)
    filled = np.flatnonzero(texts.n_words)
    if len(filled):
        begin = (np.cumsum(texts.n_words) - texts.n_words)[filled]
        result[filled] = np.add.reduceat(vectors[slot], begin, axis=0) / texts.n_words[filled, None]
    return result


class Network:
    """Two layers, trained by Adam on standardised inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 1500, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-6
        self.temperature = 1.0
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        order = rng.permutation(len(x))
        rest, learn = order[: len(x) // 5], order[len(x) // 5 :]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            some = rng.choice(learn, 256)
            z = (x[some] - self.mean) / self.spread
            hidden = np.tanh(z @ self.weights[0] + self.weights[1])
            error = (1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3]))) - y[some]) / len(some)
            back = np.outer(error, self.weights[2]) * (1 - hidden**2)
            slopes = [z.T @ back + 1e-4 * self.weights[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for w, slope, (first, second) in zip(self.weights, slopes, moments, strict=True):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                w -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if len(rest):
            logits = self.logits(x[rest])
            loss = lambda t: np.logaddexp(0, np.where(y[rest] > 0, -logits, logits) / t).mean()
            self.temperature = min(np.geomspace(0.5, 5, 40), key=loss)

    def logits(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.spread
        return np.tanh(z @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def learn(docs: DataFrame, labels: DataFrame, vectors: np.ndarray) -> Network | None:
    """A network fitted to ``quality`` of at most ``SAMPLE`` documents of
    ``labels``, picked by hash; none without labels."""
    usable = labels.where("quality is not null and doc_id is not null").where(~held_out())
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("doc_id", "quality")
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))

    def features(batches):
        for part, texts in blocks(batches):
            yield pa.RecordBatch.from_pydict({"x": [row.tobytes() for row in pooled(texts, vectors)], "y": part.column("quality")})

    rows = sample.mapInArrow(features, "x binary, y int").orderBy("x", "y").toPandas()  # SAMPLE rows at most
    if rows.empty:
        return None
    return Network(np.frombuffer(b"".join(rows.x), np.float32).reshape(len(rows), -1), rows.y.to_numpy())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    Without labels all scores are 0.5."""
    vectors = word_vectors(docs)
    network = learn(docs, labels, vectors)

    def score(batches):
        for part, texts in blocks(batches):
            value = network.probability(pooled(texts, vectors)) if network else np.full(texts.n, 0.5)
            columns = [part.column("doc_id"), part.column("held_out"), pa.array(value, pa.float64()), pa.array((value >= GOOD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its quality score."""
    return scored(documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))
