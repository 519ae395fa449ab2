import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm import prefix_trie, repeated_passages, spelling_variants

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    """Texts with columns whose names the operators use for themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, words string, spans int")


def expected_without_repeats(texts, window):
    words = [WORDS.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("bucket_strings", [5000, 2])
def test_repeated_passages_equal_a_count_of_all_windows(spark, monkeypatch, bucket_strings):
    monkeypatch.setattr(repeated_passages, "BUCKET_STRINGS", bucket_strings)
    pick = random.Random(5)
    fresh = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    passage, line = fresh(50), fresh(12)
    texts = [f"{fresh(k)}  {passage}\n{fresh(9)}" for k in range(30)] + [None, "", " \t\n", passage.replace(" ", "\n\n"), passage.upper()]
    texts += [fresh(34), fresh(35), "same " * 40, "é ü " * 30, f"{line} {fresh(3)} {line}", fresh(60_000), "x" * 300_000]
    texts += [texts[3], texts[3]]
    ids = [*range(len(texts) - 4), None, None, 7, 7]
    rows = repeated_passages.without_repeats(frame(spark, zip(ids, texts, strict=True)), 35).collect()
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed, r.text) for r in rows)
    assert got == sorted((i or -1, *e) for i, e in zip(ids, expected_without_repeats(texts, 35), strict=True))


def test_no_texts_have_no_repeats(spark):
    assert repeated_passages.without_repeats(frame(spark, [])).count() == 0


def expected_trie(turns, conversations):
    rows = defaultdict(list)
    for conv, turn, role, text in turns:
        rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for conv in sorted({*rows, *conversations} - {None}):
        path = tuple(x[2:] for x in sorted(rows[conv]))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children.update(p[:-1] for p in members if p)
    out = []
    for p, own in members.items():
        subtree = [q for q in members if q[: len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(WORDS.findall(q[-1][1])) for q in subtree if q)
        digest = hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
        out.append((own[0], len(p), members[p[:-1]][0] if p else None, len(own), children[p], sum(not children[q] for q in subtree), saved, digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [10_000, 7])
def test_trie_equals_a_plain_grouping_of_prefixes(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", block)
    # Chat turns made up for the test.
    pick = random.Random(3)
    turns = [(c, t, pick.choice(["user", "assistant", None]), pick.choice(["hi there", "how are you", "", None, "bye"])) for c in range(40) for t in range(pick.randrange(1, 6))]
    turns += [(100, None, "user", "hi there"), (100, 0, "user", "bye"), (None, 1, "user", "lost"), *[(c, 0, "user", "the same") for c in range(200, 230)]]
    turns += [(300 + k, t, "user", f"only {k if t == 3 else 0}") for k in range(300) for t in range(4)]
    table = spark.createDataFrame([(*t, "own") for t in turns], "conv_id long, turn long, role string, text string, prefix string")
    more = spark.createDataFrame([(5,), (999,), (None,)], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(table, more).collect()), key=str)
    assert got == expected_trie(turns, [5, 999])


def test_a_radix_tree_keeps_its_children_through_every_layout():
    for size in (1, 4, 5, 16, 17, 48, 49, 256):
        children, bytes_ = prefix_trie.FewChildren(), random.Random(size).sample(range(256), size)
        for byte in bytes_:
            children = children.put(byte, prefix_trie.RadixNode(bytes([byte])))
        children = children.put(bytes_[0], prefix_trie.RadixNode(b"new"))
        assert children.get(bytes_[0]).edge == b"new" and len(children.ascending()) == size
        assert [b for b in range(256) if children.get(b)] == sorted(bytes_)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    pick = random.Random(9)
    bases = ["".join(pick.choices("abcdeéß", k=pick.randrange(7, 13))) for _ in range(40)] + ["a" * 9, "a" * 10, "banananana", "z" * 5000, "z" * 4999, "q" * 33, "q" * 32]
    texts = [None, "", "  ", "short words only", "Same-SAME straße×long÷run"]
    for word in bases:
        texts.append(f"{word.upper() if word.isascii() else word}, " * pick.choice([2, 30, 300]))
        for _ in range(4):
            at, new = pick.randrange(len(word)), pick.choice("abcé")
            texts.append(" ".join([pick.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at:], word[:at] + new + word[at + 1 :]])] * pick.randrange(1, 4)))
    n = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()) if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}
    cut = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    change = lambda a, b: len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
    near = {w: [v for v in n if change(v, w) or (len(v) == len(w) - 1 and v in cut(w)) or (len(w) == len(v) - 1 and w in cut(v))] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: best[w] if best[w] and n[best[w]] >= 10 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    rows = spelling_variants.spelling_variants(frame(spark, enumerate(texts))).collect()
    assert {tuple(r) for r in rows} == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n} and len(rows) == len(n)
    assert sum(map(bool, form.values())) > 10


def test_frequent_grams_are_extended_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LIST_WORDS", 1)
    texts = [f"common{a}{b}ending " * 2 for a in "abcdef" for b in "abcdef"]
    rows = spelling_variants.spelling_variants(frame(spark, enumerate(texts))).collect()
    assert len(rows) == 36 and {r.n_near for r in rows} == {10}


def test_words_too_short_for_the_index_are_refused():
    with pytest.raises(ValueError):
        spelling_variants._meeting("ab", {})
