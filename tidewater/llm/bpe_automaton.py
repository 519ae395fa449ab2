"""Encode and decode text with an automaton compiled from BPE merges.

The automaton reads tokens: its state is the last token read, and an arc
leads to every token that may follow in the output of the merge rules. It
starts with a loop for every byte. Compiling a merge of ``u`` and ``v`` adds
one gadget: the arc ``v`` after ``u`` is cut, since the merge would have
joined them, and wherever ``u`` could be read, an arc ``uv`` appears that
goes on like ``v``. States made this way differ from older ones in a single
arc, so a gadget is stored as its cut and the rank at which it happens, and a
row of the transition table is worked out when it is first needed.

Exactly one path through the automaton spells a given word, and its arcs are the
word's BPE tokens. Encoding follows the longest arcs first and steps back
from dead ends. Decoding emits the labels of the arcs.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.frames import documents
from tidewater.llm.pieces import PieceEncoder, tokenizer_file


#: How the byte-level tokenizer splits a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabularies:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BpeAutomaton:
    """Tokens of words, both as bytes, under merge rules in rank order."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.ids = vocabulary
        #: Ids of tokens, and None for what only begins some.
        self.begun: dict[bytes, int | None] = {token[:k]: None for token in vocabulary for k in range(1, len(token))} | vocabulary
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        for rank, (left, right) in enumerate(merges):
            u, v, uv = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if uv in self.born:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.cut[u, v], self.parts[uv], self.born[uv] = rank, (u, v), rank

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged,
        each with the rank at which it went up in the next."""
        edge, until = [(token, float("inf"))], token
        while until in self.parts:
            part = self.parts[until][side]
            edge.append((part, self.born[until]))
            until = part
        return edge

    def follows(self, last: int, token: int) -> bool:
        """Whether the arc ``token`` leaves the state after ``last``."""
        known = self.arcs.get((last, token))
        if known is None:
            # Of two merges of one rank, the left one comes first.
            known = self.arcs[last, token] = not any(
                self.cut.get((u, v), float("inf")) < u_until and self.cut[u, v] <= v_until
                for u, u_until in self._edge(last, 1) for v, v_until in self._edge(token, 0)
            )
        return known

    def _from(self, word: bytes, at: int) -> list[tuple[int, int]]:
        """The tokens that ``word`` has at ``at``, shortest first, with their ends."""
        found, begun = [], self.begun
        for end in range(at + 1, len(word) + 1):
            token = begun.get(word[at:end], -1)
            if token == -1:
                break
            if token is not None:
                found.append((token, end))
        return found

    def encode(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        path: list[int] = []
        choices, dead = [self._from(word, 0)], set()
        while choices:
            while choices[-1]:
                token, end = choices[-1].pop()
                if end not in dead and (not path or self.follows(path[-1], token)):
                    path.append(token)
                    if end == len(word):
                        return path
                    # A prefix has one path, so a place left without success stays a dead end.
                    dead.add(end)
                    choices.append(self._from(word, end))
            choices.pop()
            if path:
                path.pop()
        raise ValueError(f"no tokens spell {word!r}")


class Codec:
    """Text to ids and back, as a byte-level BPE tokenizer file has it."""

    def __init__(self, file: str):
        spec = json.loads(file)
        as_byte = byte_characters()
        raw = lambda token: bytes(as_byte[c] for c in token)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {raw(token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        automaton = BpeAutomaton(vocabulary, [(raw(u), raw(v)) for u, v in pairs])
        special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

        def encode(text: str) -> list[int]:
            parts = special.split(text) if special and special.search(text) else [text]
            return [i for part in parts for i in ([added[part]] if part in added else
                                                  [i for word in SPLIT.findall(part) for i in automaton.encode(word.encode())])]

        self.encoder = PieceEncoder(lambda pieces: [*map(encode, pieces)], tuple(added))
        self.labels = {i: token for token, i in vocabulary.items()} | {i: text.encode() for text, i in added.items()}

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``. Bytes that are no UTF-8 become U+FFFD."""
        labels = self.labels
        return b"".join([labels[i] for i in ids.tolist()]).decode("utf-8", "replace")


def encoded(docs: DataFrame, file: str, *kept: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``ids``, and whether decoding them gives
    its text back, then the columns ``kept``. Text with unusual characters survives too, so false points to
    a fault."""

    def encode(batches):
        codec = Codec(file)
        for part, texts in codec.encoder.of_texts(batches):
            same = [codec.decode(ids) == (text or "") for ids, text in zip(texts, part.column("text").to_pylist(), strict=True)]
            columns = [part.column("doc_id"), pa.array(texts, pa.list_(pa.int32())), pa.array(same), *map(part.column, kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "lossless", *kept])

    schema = StructType.fromDDL("doc_id long, ids array<int>, lossless boolean")
    schema = StructType([*schema, *[docs.schema[name] for name in kept]])
    return docs.select(F.col("doc_id").cast("long"), "text", *kept).mapInArrow(encode, schema)


def round_trip(docs: DataFrame, file: str) -> DataFrame:
    """Per row of ``docs``, the count and digest of its ids and the digest of
    the text decoded from them."""

    def check(batches):
        codec = Codec(file)
        decimal = [str(i) for i in range(max(codec.labels) + 1)]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for part, texts in codec.encoder.of_texts(batches):
            rows = [(len(ids), digest(",".join([decimal[i] for i in ids.tolist()])), digest(codec.decode(ids))) for ids in texts]
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(check, schema)


def round_trip_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded with the tokenizer of ``TOKENIZER_DIR``."""
    return round_trip(documents(spark, tables), tokenizer_file())
