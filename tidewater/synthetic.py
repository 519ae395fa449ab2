"""Repeatable synthetic person records, generated as a distributed job.

Each field of row ``i`` is a hash of (seed, field, i), so the table is the
same for any partition count and any executor layout, and any slice of rows
can be regenerated alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import PERSON

# Value ranges of the generated fields (inclusive).
ID_RANGE = (0, 9_999)
YEAR_RANGE = (1965, 1984)
MONTH_RANGE = (1, 12)
SALARY_RANGE = (0, 9_999_998)
NAME_LENGTH = 10
GENDER_LENGTH = 5

# Characters names and genders are drawn from: Latin letters plus a few
# letters and symbols from other scripts, so text is mixed Unicode.
ALPHABET = ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
            "éñøüßłćıαβжשعहカあ中文한😀🌍")


def _draw(seed: int, field: str, row: Column, lo: int, hi: int) -> Column:
    """A repeatable integer in [lo, hi] for (seed, field, row)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), row)
    return (F.pmod(h, F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def _text(seed: int, field: str, row: Column, length: int) -> Column:
    size = len(ALPHABET)
    chars = [F.substring(F.lit(ALPHABET), _draw(seed, f"{field}{k}", row, 1, size), 1) for k in range(length)]
    return F.concat(*chars)


def generate_people(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """``n`` person records with the person schema; ids repeat freely."""
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    i = F.col("id")
    return rows.select(
        _draw(seed, "id", i, *ID_RANGE).alias("id"),
        _text(seed, "name", i, NAME_LENGTH).alias("name"),
        _draw(seed, "dob_year", i, *YEAR_RANGE).alias("dob_year"),
        _draw(seed, "dob_month", i, *MONTH_RANGE).alias("dob_month"),
        _text(seed, "gender", i, GENDER_LENGTH).alias("gender"),
        _draw(seed, "salary", i, *SALARY_RANGE).alias("salary"),
    ).to(PERSON)
