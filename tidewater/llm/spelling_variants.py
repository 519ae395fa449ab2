"""Group the spelling variants of a corpus's words.

Two words are near when one edit (a letter inserted, deleted or replaced)
turns one into the other. A rare word's *form* is its commonest near word, if that
is common enough to be the intended spelling. The pairs come from an index of
variable-length grams:

1. Grams start with three letters. Those that many words hold are looked up in
   a dictionary and extended, letter by letter, until few words hold them. The
   dictionary keeps frequent grams only, so its size is bounded.
2. A word has one gram per starting letter, word ends included. A gram depends on
   its own letters alone, so an edit affects only the grams that cover it. The most
   grams that one edit can affect tells how many two near words must share.
3. Each word enters the lists of its rarest grams, just enough of them that
   near words must meet in one. The words of a list are compared by their common start
   and end; a pair that meets in several lists counts once.

Words are runs of the letters a-z and U+00C0 to U+00FF, with A-Z lower-cased. Null and
empty texts have none, and columns other than ``text`` play no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
#: Grams in more words than this are extended...
LIST_WORDS = 64
#: ...unless more grams than this would be: the dictionary has at most so many of each length.
DICTIONARY_GRAMS = 200_000
#: Distinct words or grams that a task adds up before it passes their counts on.
GATHERED = 200_000
#: Words compared as rows of one array; longer ones are compared one by one.
ROW_LETTERS = 32
LIST_ROWS = 50_000


def _tallied(name: str, found: Callable[[list], Iterator[list]]):
    """A task that counts the values that ``found`` lists for a column of text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({name: pa.array(total, pa.string()), "n": pa.array(total.values(), pa.int64())})
        for batch in batches:
            for values in found(batch.column(0).to_pylist()):
                total.update(values)
                if len(total) > GATHERED:
                    yield rows()
                    total.clear()
        yield rows()

    return count


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``shortest`` letters and ``least`` occurrences or more."""
    run = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)
    lowered = lambda texts: (run.findall(t.encode().lower().decode()) for t in texts if t)
    counts = docs.select("text").mapInArrow(_tallied("word", lowered), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _all_grams(words: list[str]) -> Iterator[list[str]]:
    texts = [f"^{word}$" for word in words]
    for q in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        yield [text[p : p + q] for text in texts for p in range(len(text) - q + 1)]


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: how often the words hold each gram that is too frequent for a list."""
    letters = words.agg(F.coalesce(F.sum(F.length("word")), F.lit(0))).first()[0]
    limit = max(LIST_WORDS, letters // DICTIONARY_GRAMS)
    counts = words.select("word").mapInArrow(_tallied("gram", _all_grams), "gram string, n long")
    return dict(counts.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > limit).toPandas().itertuples(index=False, name=None))


def decomposed(word: str, frequent: dict[str, int]) -> tuple[list[tuple[int, str]], int]:
    """The grams of a word, rarest first, each with its count in the dictionary (0: few), and
    how many of them one edit affects at most. A gram's repeats are numbered."""
    text = f"^{word}$"
    last, grams, covering = len(text), [], [0] * (len(text) + 1)
    for p in range(last - SHORTEST_GRAM + 1):
        end = p + SHORTEST_GRAM
        gram = text[p:end]
        n = frequent.get(gram, 0)
        while n and end - p < LONGEST_GRAM and end < last:
            end += 1
            gram = text[p:end]
            n = frequent.get(gram, 0)
        covering[p] += 1
        covering[end] -= 1
        grams.append((n, gram))
    grams.sort()
    if any(map(eq, grams, grams[1:])):
        grams = [(n, gram + (str(k) if k else "")) for (n, gram), same in groupby(grams) for k, _ in enumerate(same)]
    return grams, max(accumulate(covering))


def _meeting(word: str, frequent: dict[str, int]) -> list[str]:
    """The lists that a word enters, in their order."""
    grams, affected = decomposed(word, frequent)
    if affected >= len(grams):
        raise ValueError(f"words must be longer than {word!r} for one edit to leave a gram")
    return [gram for _, gram in grams[: affected + 1]]


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def _same_letters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters two rows share before the first that differs."""
    different = a != b
    return np.where(different.any(1), different.argmax(1), a.shape[1])


def near_pairs(lists: np.ndarray, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places whose words are near and in the same list; equal lists lie side by side."""
    sizes = np.array([len(w) for w in words])
    short = [w if len(w) <= ROW_LETTERS else b"" for w in words]
    rows, backward = (np.array(x, f"S{ROW_LETTERS}").view(np.uint8).reshape(len(words), ROW_LETTERS) for x in (short, [w[::-1] for w in short]))
    # Which letters a word has, as bits: one edit changes two of them at most.
    letters = np.bitwise_or.reduce(np.where(rows > 0, np.uint64(1) << (rows % 64).astype(np.uint64), np.uint64(0)), axis=1)
    letters[sizes > ROW_LETTERS] = 0
    left, apart = np.arange(len(words)), 1
    while len(left):
        left = left[: np.searchsorted(left, len(words) - apart)]
        left = left[lists[left + apart] == lists[left]]
        long = np.maximum(sizes[left], sizes[left + apart]) > ROW_LETTERS
        a = left[long | (np.bitwise_count(letters[left] ^ letters[left + apart]) <= 2)]
        a = a[np.abs(sizes[a + apart] - sizes[a]) <= 1]
        longest = np.maximum(sizes[a], sizes[a + apart])
        near = np.zeros(len(a), bool)
        long = longest > ROW_LETTERS
        near[long] = [one_edit(words[i], words[i + apart]) for i in a[long]]
        i = a[~long]
        near[~long] = _same_letters(rows[i], rows[i + apart]) + _same_letters(backward[i], backward[i + apart]) >= longest[~long] - 1
        if near.any():
            yield a[near], a[near] + apart
        apart += 1


def near_words(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """Per word with near words: ``n_near``, their number, ``near``, the commonest of them (of
    equally common ones the first in code-point order), and ``near_n``, how often that occurs."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [_meeting(word, frequent) for word in batch.column("word").to_pylist()]
            own = batch.take(pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists])))
            yield pa.RecordBatch.from_arrays([pa.array([g for x in lists for g in x], pa.string()), *own.columns], ["gram", "word", "n"])

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        grams, words = table["gram"].to_pylist(), table["word"].to_pylist()
        lists = np.cumsum([a != b for a, b in zip(grams, ["", *grams])])
        for left, right in near_pairs(lists, [w.encode("latin-1") for w in words]):
            a, b = table.take(left), table.take(right)
            yield from pa.table([a["word"], a["n"], b["word"], b["n"]], ["a", "a_n", "b", "b_n"]).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_tables([t for t in (held, pa.Table.from_batches([batch])) if t])
            grams = held["gram"]
            if len(held) > LIST_ROWS and grams[0] != grams[-1]:
                end = len(held) - 1
                while grams[end - 1] == grams[len(held) - 1]:
                    end -= 1
                yield from compared(held.slice(0, end))
                held = held.slice(end)
        if held:
            yield from compared(held)

    lists = words.select("word", "n").mapInArrow(enter, "gram string, word string, n long")
    pairs = lists.repartition("gram").sortWithinPartitions("gram", "word").mapInArrow(compare, "a string, a_n long, b string, b_n long")
    side = lambda word, near: F.struct(F.col(word).alias("word"), (-F.col(f"{near}_n")).alias("less"), F.col(near).alias("near"))
    both = pairs.distinct().select(F.inline(F.array(side("a", "b"), side("b", "a"))))
    found = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("first"))
    return found.select("word", "n_near", F.col("first.near").alias("near"), (-F.col("first.less")).alias("near_n"))


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Every ``word`` of ``shortest`` letters and ``least`` occurrences or more, with ``n``, its occurrences,
    ``n_near``, how many of these words are one edit away, ``form``, the commonest of them if it occurs
    at least ``times`` times as often (else null), ``form_n``, and ``root``, where following forms ends."""
    words = stored(word_counts(docs, shortest, least), "words")
    near = near_words(words, frequent_grams(words))
    is_form = F.col("near_n") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "variants")
    # Each step doubles how far forms are followed; counts grow along the way, so few steps are needed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
