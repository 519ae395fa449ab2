from collections import Counter

import pytest

from tidewater.functions.text import tokenize
from tidewater.operators.words import frequent_words, word_count
from tidewater.plans import text


def jvm_split(line: str) -> list[str]:
    """What a JVM ``line.split(" ")`` returns: trailing empty tokens removed,
    a non-empty line of spaces gives nothing, an empty line one empty token."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("line,expected", [
    (" a  b ", ["", "a", "", "b"]),
    ("", [""]),
    ("  ", []),
    ("a\tb c  d", ["a\tb c", "", "d"]),
])
def test_exact_split_cases(spark, line, expected):
    df = spark.createDataFrame([(line,)], "value string")
    got = [r.token for r in tokenize(df, exact=True).orderBy("pos").collect()]
    assert got == expected == jvm_split(line)


def test_tokens_match_brute_force(spark, odd):
    lines = text.load(spark, odd, "text_lines")
    source = [(r.file, r.line_no, r.value) for r in lines.collect()]
    exact = sorted((r.file, r.line_no, r.pos, r.token) for r in text.tokenize_lines_exact(spark, odd).collect())
    assert exact == sorted((f, n, i, t) for f, n, v in source for i, t in enumerate(jvm_split(v), start=1))
    plain = sorted((r.file, r.line_no, r.pos, r.token) for r in text.tokenize_lines(spark, odd).collect())
    assert plain == sorted((f, n, i, t) for f, n, v in source
                           for i, t in enumerate([t for t in v.split(" ") if t], start=1))


def test_word_counts_match_brute_force(spark, odd):
    lines = text.load(spark, odd, "text_lines")
    expected = Counter(t for r in lines.collect() for t in r.value.split(" ") if t)
    got = {r.word: r["count"] for r in word_count(lines).collect()}
    assert got == dict(expected)
    frequent = {r.word: r["count"] for r in frequent_words(lines).collect()}
    assert frequent == {w: c for w, c in expected.items() if c > 1}


def test_word_count_keeps_case_punctuation_and_accents(spark):
    # Accented words in decomposed and precomposed form, made up for the test.
    df = spark.createDataFrame([("Word word word, café café",)], "value string")
    got = {r.word: r["count"] for r in word_count(df).collect()}
    assert got == {"Word": 1, "word": 1, "word,": 1, "café": 1, "café": 1}
