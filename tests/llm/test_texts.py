import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm import attention_lm, bpe_automaton, quality_model, quality_rules, token_planes
from tidewater.llm.pieces import tokenizer_file
from tidewater.llm.words import Texts

# Made up for the tests: pieces that words, lines and tokens can break at.
PIECES = ["a", "e", "th", " the", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\xa0", "'s", "12", "é", "Ж", "中", "😀", "!!", "##", "—", "　", "<|endoftext|>"]


def texts(n, longest=30, seed=1):
    rng = random.Random(seed)
    return ["", None, *("".join(rng.choice(PIECES) for _ in range(rng.randrange(longest))) for _ in range(n))]


def frame(spark, values, first=0):
    return spark.createDataFrame([(first + i, t, i) for i, t in enumerate(values)], "doc_id long, text string, n_words int")


def test_words_windows_and_lines_equal_those_of_plain_splitting():
    values = texts(300)
    found = Texts(pa.array(values))
    words = [(t or "").encode().split() for t in values]
    assert found.n_words.tolist() == [*map(len, words)]
    first, hashes = found.windows(3)
    expected = [tuple(w[i : i + 3]) for w in words for i in range(len(w) - 2)]
    assert len(set(zip(expected, hashes.tolist(), strict=True))) == len(set(expected)) == len(set(hashes.tolist()))
    assert len(found.lines()[0]) == sum(bool(line.split()) for t in values for line in (t or "").encode().split(b"\n"))


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    library = Tokenizer.from_str(tokenizer_file())
    values = texts(400) + ["word " * 20_000]
    rows = {r.doc_id: r for r in bpe_automaton.round_trip(frame(spark, values), tokenizer_file()).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(values):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(decoded)), text


def test_stored_ids_come_back_in_order(spark, scratch):
    library = Tokenizer.from_str(tokenizer_file())
    values = texts(400, seed=2)
    token_planes.write_ids(frame(spark, values), scratch, tokenizer_file())
    start = 0
    for row, text in zip(token_planes.read_ids(spark, scratch).orderBy("doc_id").collect(), values, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("size", [0, 1, token_planes.BLOCK, token_planes.BLOCK + 5])
def test_planes_hold_any_number_of_ids(size):
    ids = np.random.default_rng(size).integers(0, 1 << 32, size).astype("<u4")
    planes = token_planes.to_planes(ids)
    assert (token_planes.from_planes([*map(len, planes)], b"".join(planes)) == ids).all()


def test_rule_counts_equal_a_plain_count(spark):
    values = texts(200, 60) + ["to be or not to be or not to be or not " * 3, "x | y\nx | y\n" * 5]
    for row, text in zip(quality_rules.judged(frame(spark, values)).orderBy("doc_id").collect(), values, strict=True):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
        expected = (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected, text
        assert row.base_failed == (len(words) < 10 or 5 * len(repeated) > len(words))


def test_score_of_a_text_does_not_depend_on_its_neighbours():
    ratios = np.random.default_rng(5).normal(size=quality_rules.BUCKETS)
    values = ["", "a", "ab", "abc", *texts(50, seed=6)]
    together = quality_rules._judge(Texts(pa.array(values)), ratios, 0)["log_ratio"]
    assert together.tolist() == [quality_rules._judge(Texts(pa.array([v], pa.string())), ratios, 0)["log_ratio"][0] for v in values]


def test_rules_and_model_tell_good_from_poor_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = quality_rules.judge_documents(spark, tables).where("not base_failed").join(labels, "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in judged) > 0.97 * len(judged)
    scored = quality_model.score_documents(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) > 0.9 * len(scored)


def test_language_model_scores_every_text(spark):
    values = ["the cat sat on the mat " * 5, "", None, "zzz qqq"] * 10
    rows = attention_lm.scored(frame(spark, values), tokenizer_file()).orderBy("doc_id").collect()
    assert len(rows) == len(values) and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert [r.n_tokens for r in rows[:4]] == [31, 1, 1, 3]


def test_attention_learns_an_embedding_for_every_id_of_the_texts(spark):
    n = 5000
    vocabulary = attention_lm.Vocabulary([f"{i:04}" for i in range(n)], np.ones(n))
    groups = np.unique(vocabulary.group(np.arange(n - 1) * n + np.arange(1, n)))
    vocabulary.learn_groups(groups, np.ones(len(groups)), np.ones(len(groups)))
    ids = np.random.default_rng(3).permutation(n - 1).astype("<u4")
    docs = spark.createDataFrame([(False, bytearray(part.tobytes())) for part in np.split(ids, [1000, 1010])], "held_out boolean, ids binary")
    learned = attention_lm.train(docs, vocabulary, n - 1)["embed"]
    start = attention_lm.by_name(attention_lm.start_weights(n))["embed"]
    assert len(learned) == n and (learned != start).any(axis=1).all()


def test_tasks_of_a_process_share_the_pieces_that_they_met():
    encoder = token_planes.row_encoder(tokenizer_file())
    first, _ = next(iter(encoder.of_texts([pa.RecordBatch.from_pydict({"text": ["some words that were not met"]})])))
    assert len(first) == 1 and len(token_planes.row_encoder(tokenizer_file()).hashes) > 0


def test_scores_do_not_depend_on_how_many_pair_counts_tasks_get(spark, monkeypatch):
    docs = frame(spark, texts(60, 60, seed=4))
    scores = []
    for pairs in (1_000_000, 20):
        monkeypatch.setattr(attention_lm, "PAIRS", pairs)
        scores.append([r.score for r in attention_lm.scored(docs, tokenizer_file()).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, ["a"]).limit(0)
    for result in (quality_rules.judged(none), quality_rules.good_documents(none), bpe_automaton.round_trip(none, tokenizer_file()), attention_lm.scored(none, tokenizer_file())):
        assert result.collect() == []


def test_word_base_of_the_scores_equals_a_plain_count(spark):
    values = ["a b a\tc", "A d", None, "", "b b b x É é", "q " * 3000, "a d", "c A"] * 3
    spaces = re.compile("[^\\x20\\x09-\\x0D]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*spaces.findall((value or "").translate(fold)), None] for value in values]  # None stands for the end
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(values))]
    counts = Counter(t for own, out in zip(tokens, held_out, strict=True) if not out for t in own)
    total, distinct = sum(counts.values()), len(counts)
    rows = attention_lm.scored(frame(spark, values), tokenizer_file()).orderBy("doc_id").collect()
    assert any(held_out) and len(rows) == len(values)
    for row, own, out in zip(rows, tokens, held_out, strict=True):
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out, len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
