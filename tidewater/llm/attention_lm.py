"""Score texts with a causal self-attention model over subword ids.

A text is the ids of a byte-level BPE tokenizer, closed by an end id. The model
predicts the class of each next id from the ids before it. It starts from how often
each class followed the previous id in all training texts; one attention layer learns what the
wider context adds. Classes are runs of the alphabetical vocabulary with equal shares of the
corpus. Within a class, an id is as likely as it followed the previous id, too. Counts are
smoothed by plain frequencies, the more the more different ids followed (Witten-Bell).
Together these give a probability to every text.

Texts are cut into overlapping windows, so that each id is scored once and sees
at least ``CONTEXT`` ids before it where the text has them. Windows of many
texts go through the masked attention together.

Training is spread over the corpus: every task takes steps from the same start
on all windows of its texts, and the weights are averaged over the tasks; this repeats a
few times. Each id has its own embedding, averaged over the tasks that met the id. Texts whose ``crc32(doc_id) % 7`` is 2 are held out of all of it.
Null texts count as empty.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import documents, stored
from tidewater.llm.pieces import tokenizer_file
from tidewater.llm.token_planes import row_encoder
from tidewater.llm.word_base import tallied, word_scores
from tidewater.llm.words import mix

WIDTH, CLASSES = 16, 64
#: Ids that a window scores, and ids before them that it sees.
SCORED, CONTEXT = 24, 8
WINDOW = SCORED + CONTEXT
#: Windows learned from in one step, and how often tasks start from common weights.
BATCH, ROUNDS = 64, 3
#: Windows scored at once, few enough for the processor's cache.
AT_ONCE = 128
#: Pairs of neighbouring ids whose counts every task gets, the commonest first; texts are joined with the counts of the others.
PAIRS = 1_000_000

#: The weights besides the embeddings of ids.
SHAPES = {"place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
_EARLIER = np.arange(WINDOW)[None, :] <= np.arange(CONTEXT, WINDOW)[:, None]


def start_weights(n_ids: int, seed: int = 11) -> np.ndarray:
    """All weights as rows of ``WIDTH``: one for each id, then those of ``SHAPES``."""
    rng = np.random.default_rng(seed)
    rest = [rng.normal(0, 0 if name in ("bias", "out") else 0.2, shape).reshape(-1, WIDTH) for name, shape in SHAPES.items()]
    return np.concatenate([rng.normal(0, 0.2, (n_ids, WIDTH)), *rest]).astype(np.float32)


def by_name(rows: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the weights in ``rows``."""
    sizes = [int(np.prod(shape)) // WIDTH for shape in SHAPES.values()]
    embed, *rest = np.split(rows, len(rows) - np.cumsum([0, *sizes[::-1]])[:0:-1])
    return {"embed": embed} | {name: part.reshape(shape) for part, (name, shape) in zip(rest, SHAPES.items(), strict=True)}


def _softmax(x: np.ndarray, visible: np.ndarray | None = None) -> np.ndarray:
    """Softmax of ``x``, in its own memory, over the places that are visible.
    Values beyond 60 either way count as 60, so none overflows."""
    np.exp(np.clip(x, -60, 60, out=x), out=x)
    if visible is not None:
        x *= visible
    x /= np.einsum("...i->...", x)[..., None]
    return x


def forward(w: dict[str, np.ndarray], follows: np.ndarray, known: np.ndarray, absent: np.ndarray) -> tuple:
    """Class probabilities of the ids after the last ``SCORED`` places of each window of ``known`` ids,
    and what training needs. ``follows`` has the log chance of each class after each id."""
    x = w["embed"][known] + w["place"]
    recent = x[:, CONTEXT:]
    project = lambda a, name: (a.reshape(-1, WIDTH) @ w[name]).reshape(a.shape)
    query, key, value = project(recent, "query"), project(x, "key"), project(x, "value")
    visible = (_EARLIER & ~absent[:, None, :]).astype(np.float32)
    weight = _softmax((query * np.float32(WIDTH**-0.5)) @ key.transpose(0, 2, 1), visible)
    state = recent + weight @ value
    logits = follows[known[:, CONTEXT:].ravel()]
    logits += state.reshape(-1, WIDTH) @ w["out"]
    logits += w["bias"]
    return _softmax(logits).reshape(len(known), SCORED, CLASSES), (x, query, key, value, weight, state)


def slopes(w: dict[str, np.ndarray], follows: np.ndarray, known: np.ndarray, absent: np.ndarray, target: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of weights that the windows use, and there the gradient of the
    mean loss over the places where ``counts`` is true."""
    p, (x, query, key, value, weight, state) = forward(w, follows, known, absent)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    back = lambda a, name: (flat(a) @ w[name].T).reshape(*a.shape[:-1], WIDTH)
    d = p
    flat(d)[np.arange(target.size), target.ravel()] -= 1
    d *= (counts / max(counts.sum(), 1))[..., None].astype(np.float32)
    d_state = back(d, "out")
    d_weight, d_value = d_state @ value.transpose(0, 2, 1), weight.transpose(0, 2, 1) @ d_state
    d_logit = d_weight
    d_logit -= np.einsum("...i,...i->...", d_weight, weight)[..., None]
    d_logit *= weight
    d_logit *= np.float32(WIDTH**-0.5)
    d_query, d_key = d_logit @ key, d_logit.transpose(0, 2, 1) @ query
    d_x = back(d_key, "key") + back(d_value, "value")
    d_x[:, CONTEXT:] += d_state + back(d_query, "query")
    order = np.argsort(known, axis=None)
    met, first = np.unique(known.ravel()[order], return_index=True)
    embed = np.add.reduceat(flat(d_x)[order], first)
    rest = {"place": d_x.sum(0), "query": flat(x[:, CONTEXT:]).T @ flat(d_query), "key": flat(x).T @ flat(d_key),
            "value": flat(x).T @ flat(d_value), "out": flat(state).T @ flat(d), "bias": flat(d).sum(0)}
    slope = np.concatenate([embed, *[rest[name].reshape(-1, WIDTH) for name in SHAPES]])
    return np.append(met, len(w["embed"]) + np.arange(len(slope) - len(met))), slope


def closed(texts: list[np.ndarray], end_id: int) -> np.ndarray:
    """The ids of texts in a row, with an end id before, between and after them."""
    return np.concatenate([np.append(end_id, ids) for ids in texts] + [[end_id]]).astype(np.int64)


def windows(texts: list[np.ndarray], end_id: int) -> tuple[np.ndarray, ...]:
    """The windows of texts: ids, whether a place is before the text, the ids to
    predict, whether there is one, and the text of each window. Texts follow an end id and close with one."""
    sequence = closed(texts, end_id)
    sizes = np.array([len(ids) + 1 for ids in texts])
    n = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(texts)), n)
    begin = (np.cumsum(sizes) - sizes)[text]
    first = SCORED * (np.arange(len(text)) - (np.cumsum(n) - n)[text])
    place = first[:, None] + np.arange(-CONTEXT, SCORED)
    at = np.clip(place, 0, sizes[text][:, None] - 1) + begin[:, None]
    return sequence[at], place < 0, sequence[at[:, CONTEXT:] + 1], place[:, CONTEXT:] < sizes[text][:, None], text


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, "<u4") for ids in batch.column("ids").to_pylist()]


def _few(batches):
    for batch in batches:
        for k in range(0, len(batch), 100):
            yield batch.slice(k, 100)


class Vocabulary:
    """Classes of ids, by one of ``counts`` an id, and what the counts of neighbours say.
    A pair is ``previous * len(names) + id``, a group ``previous * CLASSES + class``."""

    def __init__(self, names: list[str], counts: np.ndarray):
        counts = counts + 1.0
        order = np.array(sorted(range(len(names)), key=names.__getitem__))
        before = np.cumsum(counts[order]) - counts[order]
        self.of = np.empty(len(names), np.int64)
        self.of[order] = np.minimum(before * CLASSES / counts.sum(), CLASSES - 1).astype(np.int64)
        self.of_class = np.bincount(self.of, counts, CLASSES)
        self.share = counts / self.of_class[self.of]

    def group(self, pairs: np.ndarray) -> np.ndarray:
        previous, ids = np.divmod(pairs, len(self.of))
        return previous * CLASSES + self.of[ids]

    def learn_groups(self, groups: np.ndarray, times: np.ndarray, kinds: np.ndarray) -> None:
        """Take in every group with how often it came, with how many different ids."""
        order = np.argsort(groups)
        self.groups, self.times, self.kinds = groups[order], times[order], kinds[order]
        previous, classes = np.divmod(self.groups, CLASSES)
        kinds = np.maximum(np.bincount(previous, minlength=len(self.of)), 1)[:, None]
        follows = (kinds * self.of_class / self.of_class.sum()).astype(np.float32)
        follows[previous, classes] += self.times
        self.follows = np.log(np.maximum(follows / follows.sum(1, keepdims=True), 1e-30))

    def learn_pairs(self, pairs: np.ndarray, n: np.ndarray) -> None:
        """Take in the commonest pairs, seen ``n`` times."""
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.gains = self.gain(self.pairs, n[order])

    def gain(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How much likelier, in log10, pairs are for having been seen ``n`` times."""
        kinds = self.kinds[np.searchsorted(self.groups, self.group(pairs))]
        return np.log10(1 + n / (kinds * self.share[pairs % len(self.of)]))

    def within(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of the id of each pair among its class, after the previous id,
        and whether the gain of the pair is still to be added, if it was ever seen."""
        pairs, back = np.unique(pairs, return_inverse=True)
        result = np.log10(self.share[pairs % len(self.of)])
        group, met = _find(self.groups, self.group(pairs))
        kinds = self.kinds[group[met]]
        result[met] += np.log10(kinds / (self.times[group[met]] + kinds))
        place, held = _find(self.pairs, pairs)
        result[held] += self.gains[place[held]]
        return result[back], (met & ~held)[back]


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted table, and whether it is there."""
    place = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return place, table[place] == values if len(table) else np.zeros(len(values), bool)


def train(ids: DataFrame, vocabulary: Vocabulary, end_id: int) -> dict[str, np.ndarray]:
    """Weights learned from the training texts in ``ids``."""
    weights = start_weights(len(vocabulary.of))
    follows, of = vocabulary.follows, vocabulary.of  # all that tasks need of the vocabulary
    values = [f"w{k}" for k in range(WIDTH)]
    for rate in np.geomspace(0.02, 0.004, ROUNDS):

        def steps(batches, weights=weights, rate=rate):
            rows = weights.copy()
            w, mean, spread = by_name(rows), np.zeros_like(rows), np.zeros_like(rows)
            taken = np.zeros((len(rows), 1), np.int64)
            for batch in _few(batches):
                known, absent, target, counts, _ = windows(_texts(batch), end_id)
                n = -(-len(known) // BATCH)
                for k in range(n):
                    some = slice(k, None, n)  # from many texts
                    at, slope = slopes(w, follows, known[some], absent[some], of[target[some]], counts[some])
                    taken[at] += 1
                    mean[at] = first = 0.9 * mean[at] + 0.1 * slope
                    spread[at] = second = 0.99 * spread[at] + 0.01 * slope**2
                    rows[at] -= rate * (first / (1 - 0.9 ** taken[at])) / (np.sqrt(second / (1 - 0.99 ** taken[at])) + 1e-6)
            used = np.flatnonzero(taken)
            sums = (rows[used] * taken[used].astype(float)).T
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(taken[used, 0]), *map(pa.array, sums)], ["row", "taken", *values])

        learned = ids.where("not held_out").select("ids").mapInArrow(steps, ", ".join(["row long, taken long", *[f"{v} double" for v in values]]))
        learned = learned.groupBy("row").agg(*[(F.sum(v) / F.sum("taken")).alias(v) for v in values]).toArrow()  # one row an id, and few more
        weights = weights.copy()
        weights[learned["row"].to_numpy()] = np.stack([learned[v].to_numpy() for v in values], axis=1)
    return by_name(weights)


def text_scores(weights: dict[str, np.ndarray], vocabulary: Vocabulary, texts: list[np.ndarray], end_id: int) -> tuple[np.ndarray, ...]:
    """The log10 probability of each text without the gains of rare pairs; then the text,
    the pair and the number of times of each pair that may have such a gain."""
    known, absent, target, counts, text = windows(texts, end_id)
    total, size = np.zeros(len(texts)), len(vocabulary.of)
    rare = [np.zeros(0, np.int64)]
    for k in range(0, len(known), AT_ONCE):
        some = slice(k, k + AT_ONCE)
        p, _ = forward(weights, vocabulary.follows, known[some], absent[some])
        chance = np.take_along_axis(p, vocabulary.of[target[some]][..., None], -1)[..., 0]
        pairs = known[some, CONTEXT:] * size + target[some]
        within, missing = (found.reshape(chance.shape) for found in vocabulary.within(pairs.ravel()))
        logs = np.where(counts[some], np.log10(np.maximum(chance, 1e-30)) + within, 0).sum(1)
        total += np.bincount(text[some], logs, len(texts))
        rare.append((text[some][:, None] * size**2 + pairs)[missing & counts[some]])
    rare, times = np.unique(np.concatenate(rare), return_counts=True)
    return total, rare // size**2, rare % size**2, times


def scored(docs: DataFrame, file: str) -> DataFrame:
    """One row per document: whether it was held out, its word counts and
    unigram score, and the model's log10 probability of its text as ``score``. Rows that share
    a ``doc_id`` are one document, whose counts and scores are their sums."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out")).where("doc_id is not null")
    tokenizer = json.loads(file)
    known = tokenizer["model"]["vocab"] | {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    end_id = max(known.values()) + 1
    names = [""] * (end_id + 1)
    for name, i in known.items():
        names[i] = name

    def encode(batches):
        for part, texts in row_encoder(file).of_texts(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array([t.astype("<u4").tobytes() for t in texts], pa.binary())], ["doc_id", "held_out", "ids"])

    def count(batches):
        for sequence in (closed(_texts(batch), end_id) for batch in _few(batches)):
            yield sequence[:-1] * len(names) + sequence[1:]

    ids = stored(docs.select("doc_id", "held_out", "text").mapInArrow(encode, "doc_id long, held_out boolean, ids binary"), "subword-ids")
    pairs = ids.where("not held_out").select("ids").mapInArrow(lambda batches: tallied(count(batches)), "value long, n long")
    pairs = stored(pairs.groupBy("value").agg(F.sum("n").alias("n")), "id-pairs")
    counts = np.zeros(len(names))
    for i, n in pairs.groupBy(F.col("value") % len(names)).agg(F.sum("n")).collect():  # one row an id
        counts[i] = n
    vocabulary = Vocabulary(names, counts)

    def group(batches, vocabulary=vocabulary):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(vocabulary.group(batch.column("value").to_numpy())), batch.column("n")], ["group", "n"])

    groups = pairs.mapInArrow(group, "group long, n long").groupBy("group").agg(F.sum("n").alias("times"), F.count("*").alias("kinds"))
    groups = groups.toArrow()  # one row an id and class at most
    vocabulary.learn_groups(*(groups[name].to_numpy() for name in ("group", "times", "kinds")))
    common = pairs.orderBy(F.desc("n"), "value").limit(PAIRS).toArrow()
    vocabulary.learn_pairs(common["value"].to_numpy(), common["n"].to_numpy())
    weights = train(ids, vocabulary, end_id)

    def score(batches):
        for batch in _few(batches):
            doc_id, held_out = batch.column("doc_id").to_numpy(), batch.column("held_out").to_numpy(False)
            values, text, pair, times = text_scores(weights, vocabulary, _texts(batch), end_id)
            # A text's own row has a number below 0 instead of a pair, which spreads these rows in the join.
            own = ~(mix(doc_id.view(np.uint64)) >> np.uint64(1)).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": doc_id, "held_out": held_out, "value": own, "times": np.zeros(len(own), np.int64), "score": values})
            yield pa.RecordBatch.from_pydict({"doc_id": doc_id[text], "held_out": held_out[text], "value": pair, "times": times, "score": np.zeros(len(text))})

    def gain(batches):
        for batch in batches:
            pair, n = batch.column("value").to_numpy(), batch.column("n").to_numpy()
            rare = ~_find(vocabulary.pairs, pair)[1]
            yield pa.RecordBatch.from_pydict({"value": pair[rare], "gain": vocabulary.gain(pair[rare], n[rare])})

    parts = ids.mapInArrow(score, "doc_id long, held_out boolean, value long, times long, score double")
    parts = parts.join(pairs.mapInArrow(gain, "value long, gain double"), "value", "left")
    scores = parts.groupBy("doc_id", "held_out").agg(F.sum(F.col("score") + F.col("times") * F.coalesce("gain", F.lit(0.0))).alias("score"))
    base = word_scores(docs, ~F.col("held_out"))
    return base.join(scores, "doc_id").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its scores."""
    return scored(documents(spark, tables), tokenizer_file())
