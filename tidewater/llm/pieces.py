"""Encode texts by looking up their pieces between spaces.

A byte-level tokenizer starts a new word at every space before a visible
character, whatever comes earlier or later. Texts are therefore cut there,
and each distinct piece is encoded once and remembered by its hash. Most of a
text is pieces seen before, which makes this many times faster than encoding
texts as they come, with the same ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.words import ALL_BYTES, Texts, blocks

#: Pieces that a task remembers at once; beyond it starts afresh.
REMEMBERED = 1_000_000

#: Bytes that surely begin a visible character: some of those after E1, E2 and E3 are spaces.
_VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def tokenizer_file(path: str | None = None) -> str:
    """The text of a tokenizer file; the byte-level BPE of ``TOKENIZER_DIR`` by default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Ids of texts. ``encode`` gives those of several strings; ``specials`` are strings
    that it treats as single tokens, so texts that hold one stay uncut."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], specials: Sequence[str] = ()):
        self.encode, self.specials = encode, specials
        self._forget()

    def _forget(self) -> None:
        """Piece ``hashes[i]`` has the ``lengths[i]`` ids from ``begins[i]`` on."""
        self.hashes, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode_in_a_row(self, pieces: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, which have ``sizes`` bytes, and where those of each piece begin and how many they are."""
        found = self.encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.concatenate(found), np.cumsum(lengths) - lengths, lengths

    def _learn(self, hashes: np.ndarray, pieces: list[str], sizes: np.ndarray) -> None:
        ids, begins, lengths = self.encode_in_a_row(pieces, sizes)
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.begins, self.lengths = np.insert(self.begins, places, begins + len(self.ids)), np.insert(self.lengths, places, lengths)
        self.ids = np.concatenate([self.ids, ids.astype("<u4")])

    def of_block(self, column: pa.Array, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text end."""
        data, edges = texts.data, texts.edges
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
        for special in self.specials:
            for i in np.flatnonzero(pc.match_substring(column, special).fill_null(False).to_numpy(False)):
                cut[edges[i] : edges[i + 1]] = False
        cut[edges[:-1][edges[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        distinct, first, which = np.unique(texts.hashes(ALL_BYTES, starts), return_index=True, return_inverse=True)

        if len(self.hashes) + len(distinct) > REMEMBERED:
            self._forget()
        places = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[places] != distinct
        new |= places == len(self.hashes)
        if new.any():
            raw, ends = data.tobytes(), np.append(starts, len(data))
            begin, end = starts[first[new]], ends[first[new] + 1]
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(begin.tolist(), end.tolist(), strict=True)], end - begin)
            places = np.searchsorted(self.hashes, distinct)

        lengths = self.lengths[places][which]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[places][which] - ends + lengths, lengths)]
        last = np.searchsorted(starts, edges[1:], "left")
        return ids, np.append(0, ends)[last]

    def of_texts(self, batches) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Batches cut into blocks, each with the ids of its texts."""
        for part, texts in blocks(batches):
            ids, ends = self.of_block(part.column("text"), texts)
            yield part, np.split(ids, ends[:-1])
