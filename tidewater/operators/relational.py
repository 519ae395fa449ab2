"""Projections, filters, SQL, typed views, caching, previews and simple aggregates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, *cols: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Pick columns (names may hold hyphens or SQL keywords) and rename some."""
    rename = rename or {}
    picked = cols or tuple(df.columns)
    return df.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in picked])


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(exprs)


def where_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case and spaces matter); nulls drop."""
    return df.where(F.col(col) == F.lit(value))


def where_range(df: DataFrame, col: str, above=None, at_most=None) -> DataFrame:
    """Rows with ``col`` strictly above ``above`` and/or at most ``at_most``; nulls drop."""
    cond = F.lit(True)
    if above is not None:
        cond = cond & (F.col(col) > F.lit(above))
    if at_most is not None:
        cond = cond & (F.col(col) <= F.lit(at_most))
    return df.where(cond)


def sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named in the text as ``{name}``."""
    return spark.sql(text, **tables)


_WIDENING = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.FloatType: (T.DoubleType,),
    T.DateType: (T.TimestampType,),
}


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    return isinstance(dst, _WIDENING.get(type(src), ()))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """View rows as a record type, matching columns by name.

    Extra columns are dropped. Fails, instead of null-filling or narrowing,
    when a record column is missing or its type cannot be widened losslessly.
    """
    by_name = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    lossy = [
        f"{f.name}: {by_name[f.name].simpleString()} -> {f.dataType.simpleString()}"
        for f in schema.fields
        if not _widens(by_name[f.name], f.dataType)
    ]
    if lossy:
        raise ValueError(f"columns would lose values: {lossy}")
    return df.select(*[f.name for f in schema.fields]).to(schema)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for repeated use inside the block and always release it after."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given (a top-n, not a full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key, null being its own key; combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "avg",
            count_name: str | None = None) -> DataFrame:
    """Mean of the non-null values of ``col`` per key (null when all are null)."""
    aggs = [F.avg(col).cast("double").alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Project, then keep each distinct row once."""
    return df.select(*(cols or df.columns)).dropDuplicates()
