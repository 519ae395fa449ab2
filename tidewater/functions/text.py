"""Splitting text lines into tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on U+0020 only, without empty tokens.

    Tabs, no-break spaces, punctuation, case and accents stay inside tokens.
    """
    return F.filter(F.split(line, " "), lambda t: t != "")


def exact_space_tokens(line: Column) -> Column:
    """Tokens of a line as a JVM ``String.split(" ")`` gives them.

    Leading and inner empty tokens are kept and trailing ones dropped, so an
    empty line gives one empty token and a non-empty line of spaces gives none.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def tokenize(df: DataFrame, col: str = "value", keep: Iterable[str] = (),
             exact: bool = False, token: str = "token", pos: str | None = "pos") -> DataFrame:
    """One row per token of ``col``; ``pos`` is the token's 1-based position
    among the line's kept tokens."""
    tokens = exact_space_tokens(F.col(col)) if exact else space_tokens(F.col(col))
    keep = list(keep)
    if pos is None:
        return df.select(*keep, F.explode(tokens).alias(token))
    return df.select(*keep, F.posexplode(tokens).alias("_p", token)).select(
        *keep, (F.col("_p") + 1).cast("int").alias(pos), token
    )
