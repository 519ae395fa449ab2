"""Words, word windows and lines of many texts at once, as numpy arrays.

A block of texts lies in one byte array. Words get 64-bit hashes from a
polynomial over their bytes, computed for the whole block in a few array
operations, so tasks handle millions of words without a Python loop.
Two different words or windows share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = [0x20, *range(0x09, 0x0E)]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        factors = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def _byte_values(zero: list[int], fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        values[65:91] = values[97:123]
    values[zero] = 0
    return values


_WORD = np.ones(256, bool)
_WORD[_SPACES] = False
_EXACT, _FOLDED = (_byte_values(_SPACES, fold) for fold in (False, True))
_LINE = _byte_values([0x0A], False)
ALL_BYTES = _byte_values([], False)


class Texts:
    """The texts of one block. Nulls count as empty. With ``fold``, A-Z count
    as a-z in the hashes of words and windows."""

    def __init__(self, column: pa.Array, fold: bool = False):
        column = column.cast(pa.binary()).cast(pa.large_binary())
        edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        size = int(edges[-1] - edges[0])
        self.data = np.frombuffer(column.buffers()[2], np.uint8, size, int(edges[0])) if size else np.zeros(0, np.uint8)
        self.edges = edges - edges[0]
        self.n = len(column)
        self.fold = fold

    @cached_property
    def is_word(self) -> np.ndarray:
        """Per byte, whether it belongs to a word."""
        return _WORD[self.data]

    @cached_property
    def starts(self) -> np.ndarray:
        """The first byte of each word."""
        before = np.zeros(len(self.data), bool)
        before[1:] = self.is_word[:-1]
        before[self.edges[:-1][self.edges[:-1] < len(self.data)]] = False
        return np.flatnonzero(self.is_word & ~before)

    @cached_property
    def doc(self) -> np.ndarray:
        """The text of each word."""
        return self.doc_at(self.starts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n)

    def doc_at(self, position: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.edges, position, "right") - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of per-byte ``values`` over each text."""
        total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
        np.cumsum(values, out=total[1:])
        return total[self.edges[1:]] - total[self.edges[:-1]]

    def hashes(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A hash of each stretch of bytes between ``starts``, of which those
        whose value is zero count as absent."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        terms = values[self.data] * _power(_BASE, len(self.data))
        return mix(np.add.reduceat(terms, starts) * _power(_INVERSE, len(self.data))[starts])

    def word_hashes(self) -> np.ndarray:
        """A hash per word."""
        return self.hashes(_FOLDED if self.fold else _EXACT, self.starts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words within a text."""
        words = self.word_hashes()
        first = np.flatnonzero(self.doc[: max(0, len(words) - size + 1)] == self.doc[size - 1 :])
        total = np.zeros(len(first), np.uint64)
        for k in range(size):
            total = (total + words[first + k]) * np.uint64(_BASE)
        return first, mix(total)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of the distinct windows of each text, in text order.
        A text with fewer words has its whole word sequence as the only one."""
        first, hashes = self.windows(size)
        doc = self.doc[first]
        short = np.flatnonzero((self.n_words > 0) & (self.n_words < size))
        if len(short):
            words, begin = self.word_hashes(), np.cumsum(self.n_words) - self.n_words
            total = np.zeros(len(short), np.uint64)
            for k in range(size - 1):
                word = words[np.minimum(begin[short] + k, len(words) - 1)]
                total = np.where(k < self.n_words[short], (total + word) * np.uint64(_BASE), total)
            doc, hashes = np.append(doc, short), np.append(hashes, mix(total + np.uint64(1)))
            order = np.argsort(doc, kind="stable")
            doc, hashes = doc[order], hashes[order]
        own = hashes ^ mix(doc)
        sorted_own = np.sort(own)
        again = sorted_own[1:][sorted_own[1:] == sorted_own[:-1]]
        if len(again):
            repeats = np.flatnonzero(np.isin(own, again))
            keep = np.ones(len(own), bool)
            keep[repeats] = False
            keep[repeats[np.unique(own[repeats], return_index=True)[1]]] = True
            doc, hashes = doc[keep], hashes[keep]
        return doc, hashes

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every line that has a word."""
        breaks = np.flatnonzero(self.data == 0x0A) + 1
        starts = np.unique(np.concatenate([self.edges[:-1], breaks]))
        starts = starts[starts < len(self.data)]
        with_word = np.zeros(len(starts), bool)
        with_word[np.searchsorted(starts, self.starts, "right") - 1] = True
        return self.doc_at(starts)[with_word], self.hashes(_LINE, starts)[with_word]


def blocks(batches: Iterable[pa.RecordBatch], fold: bool = False, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batches cut into blocks of bounded size, each with its texts."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0)
        start, room = 0, BLOCK_BYTES
        for i, size in enumerate(sizes.to_pylist()):
            if size > room and i > start:
                part = batch.slice(start, i - start)
                yield part, Texts(part.column(column), fold)
                start, room = i, BLOCK_BYTES
            room -= size
        if start < len(sizes):
            part = batch.slice(start)
            yield part, Texts(part.column(column), fold)
