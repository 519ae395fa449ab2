"""Find secrets in texts: known shapes, and strings too random to be words.

Assignments to secret-like names, cloud access keys and long hexadecimal
strings are found by pattern. Further candidates are long strings of key
characters. Each is scored by the Shannon entropy of a window that slides over it,
kept up to date from character counts: a step changes two counts and the two
terms of the sum that depend on them, so the time grows with the length of the string. A string
is reported when some window reaches the bound of its character class, it is mixed like a
random one, it is not on the allow-list, and no known shape covers it already.

Everything runs in built-in SQL functions. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import documents
from tidewater.llm.spans import matches

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Character classes, the first that fits counts: pattern of the whole string, least entropy in bits of a window.
CLASSES = (("^[0-9]+$", 2.9), ("^[0-9a-fA-F]+$", 3.0), ("^[0-9A-Z]+$", 3.5), ("", 3.8))
#: Least and most share of capitals in a random string without digits. Joined words have fewer.
CAPITALS = (0.3, 0.7)
#: Harmless strings of that kind: placeholders, counting sequences, UUIDs and paths.
ALLOWED = r"(?i)example|sample|placeholder|xxxx|0123456789|abcdefghij|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[a-z_-]*(/[a-z_-]+)+[0-9]*$"


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits, of ``window`` neighbouring characters of ``ALPHABET``; 0 for shorter strings.

    The counts are a string with one character for each of the alphabet: ``A`` for none, ``B`` for one and so on."""
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    leaving = F.concat(F.array_repeat(F.lit(0), window), places)
    steps = F.slice(F.arrays_zip(places.alias("new"), leaving.alias("old")), F.lit(1), F.char_length(value))
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    count = lambda counts, at: F.ascii(F.substring(counts, at, F.lit(1))) - 65
    change = lambda counts, at, n: F.overlay(counts, F.char(n + 65), at, F.lit(1))

    def leave(state: Column, old: Column) -> Column:
        n = count(state["counts"], old)
        return F.when(old > 0, F.struct(change(state["counts"], old, n - 1).alias("counts"), (state["total"] - term(n) + term(n - 1)).alias("total"))).otherwise(
            F.struct(state["counts"].alias("counts"), state["total"].alias("total")))

    def enter(state: Column, new: Column, best: Column, full: Column) -> Column:
        n = count(state["counts"], new)
        total = state["total"] - term(n) + term(n + 1)
        bits = F.when(full, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(change(state["counts"], new, n + 1).alias("counts"), total.alias("total"), F.greatest(best, bits).alias("best"), (state["seen"] + 1).alias("seen"))

    def step(state: Column, item: Column) -> Column:
        # The one-element array gives the state without the old character a name, so it is worked out once.
        left = F.array(leave(state, item["old"]).withField("seen", state["seen"]))
        return F.element_at(F.transform(left, lambda s: enter(s, item["new"], state["best"], s["seen"] >= window - 1)), 1)

    start = F.struct(F.lit("A" * len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(0).alias("seen"))
    return F.aggregate(steps, start, step, lambda s: s["best"])


def looks_random(value: Column) -> Column:
    """Whether some window of ``value`` reaches the entropy bound of its class, and
    it has a digit or about as many capitals as small letters."""
    bound = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        bound = F.when(F.regexp_like(value, F.lit(pattern)), bits).otherwise(bound)
    capitals = F.char_length(F.regexp_replace(value, "[^A-Z]", "")) / F.char_length(value)
    mixed = F.regexp_like(value, F.lit("[0-9]")) | capitals.between(*CAPITALS)
    return mixed & ~F.regexp_like(value, F.lit(ALLOWED)) & (window_entropy(value) >= bound)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of the spans by start, then kind as listed."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts and spans of the secrets in its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = {
        "assign": F.filter(matches(text, ASSIGN, 2), lambda s: F.char_length(s["value"]) >= 12),
        "access": matches(text, ACCESS),
        "hex": matches(text, HEX),
    }
    tagged = lambda kind, rank: lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    found = docs.select(F.col("doc_id").cast("long"), matches(text, CANDIDATE).alias("candidates"),
                        *[F.transform(spans, tagged(kind, rank)).alias(kind) for rank, (kind, spans) in enumerate(kinds.items())])
    base = F.col("base")
    covered = lambda c: F.exists(base, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    added = F.filter("candidates", lambda c: ~covered(c) & looks_random(c["value"]))
    found = found.withColumn("base", F.concat(*kinds))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.concat(base, F.transform(added, tagged("entropy", len(kinds))))).alias("spans"),
    )


def find_document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the secrets in its text."""
    return find_secrets(documents(spark, tables))
