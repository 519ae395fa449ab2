"""Word counts over text corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every token (split on U+0020, empty tokens dropped).

    Works on streams too. Counting is combined map-side, so frequent words
    cost one row per task in the shuffle.
    """
    words = df.select(F.explode(space_tokens(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_words(df: DataFrame, col: str = "value", more_than: int = 1) -> DataFrame:
    """Words that occur more than ``more_than`` times."""
    return word_count(df, col).where(F.col("count") > more_than)
