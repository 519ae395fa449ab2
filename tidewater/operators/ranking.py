"""Numbering, top-1 per group and per-group extremes.

Keys that order rows are given as ``(column, direction)`` pairs where
direction is one of ``asc`` (nulls first), ``asc_nulls_last``, ``desc``
(nulls last) or ``desc_nulls_first``, the same defaults as Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.storage import shared_root

OrderKey = tuple[str, str]

_DIRECTIONS = {
    "asc": lambda c: F.col(c).asc_nulls_first(),
    "asc_nulls_last": lambda c: F.col(c).asc_nulls_last(),
    "desc": lambda c: F.col(c).desc_nulls_last(),
    "desc_nulls_first": lambda c: F.col(c).desc_nulls_first(),
}


def _normalise(order: Sequence[OrderKey | str]) -> list[OrderKey]:
    out = []
    for k in order:
        key = (k, "asc") if isinstance(k, str) else k
        if key[1] not in _DIRECTIONS:
            raise ValueError(f"unknown direction {key[1]!r}")
        out.append(key)
    return out


def sort_columns(order: Sequence[OrderKey | str]) -> list[Column]:
    return [_DIRECTIONS[d](c) for c, d in _normalise(order)]


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[OrderKey | str],
                name: str = "rank", spread: bool = False, slices: int | None = None) -> DataFrame:
    """Number the rows of each group 1..n in ``order``, with no ties.

    Give a total order (ending in a unique key) for a repeatable numbering.
    By default a group is numbered inside one task (a window), so one group
    must fit a task's sort. With ``spread`` a group may be of any size: see
    ``number_rows_spread``.
    """
    if spread:
        return number_rows_spread(df, by, order, name, slices)
    w = Window.partitionBy(*by).orderBy(*sort_columns(order))
    return df.withColumn(name, F.row_number().over(w))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def number_rows_spread(df: DataFrame, by: Sequence[str], order: Sequence[OrderKey | str],
                       name: str = "rank", slices: int | None = None, keep: str = "checkpoint") -> DataFrame:
    """``number_rows`` for groups of any size, including one group holding a
    large share of all rows.

    1. Range-partition the rows on (group, order) into ``slices``: Spark samples
       the full sort key, so a hot group is cut into contiguous slices held by
       different tasks. The range bounds come from a sample, so every later
       step must read one and the same slicing: the sliced rows are
       checkpointed (``keep="checkpoint"``, the default) to the session's
       checkpoint folder, which cuts the lineage and holds no memory;
       ``keep="persist"`` caches them instead (all steps then read one
       exchange with fixed bounds, and lost blocks are recomputed through it),
       which is faster but stays cached until the caller unpersists.
    2. Number rows inside each (slice, group) with a window; a slice is
       bounded by the range partition size.
    3. Add, for the groups that span slices, the count of their rows in
       earlier slices. Only a slice's first and last groups can span slices,
       so this carry table has at most two rows per slice and is broadcast.
    """
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = list(by)
    keys = sort_columns([(c, "asc") for c in by]) + sort_columns(order)
    sliced = df.repartitionByRange(slices, *keys).withColumn("_slice", F.spark_partition_id())
    if keep == "persist":
        sliced = sliced.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        shared_root(spark)  # the checkpoint folder must exist on shared storage
        sliced = sliced.checkpoint(eager=True)

    inside = Window.partitionBy("_slice", *by).orderBy(*sort_columns(order))
    local = sliced.withColumn("_local", F.row_number().over(inside))

    group = F.struct(*[F.col(c) for c in by])
    edges = sliced.groupBy("_slice").agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
    edge_groups = (edges.select("_slice", F.explode(F.array("_first", "_last")).alias("_g"))
                   .select("_slice", *[F.col(f"_g.{c}").alias(c) for c in by]).dropDuplicates())
    # At most two rows per slice: bounded by the slice count.
    edge_groups = F.broadcast(edge_groups)
    edge_rows = sliced.select("_slice", *by).join(
        edge_groups.withColumnRenamed("_slice", "_s"),
        (F.col("_slice") == F.col("_s")) & _null_safe_on(sliced, edge_groups, by), "left_semi")
    edge_counts = edge_rows.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = edge_counts.select("_slice", *by, F.sum("_n").over(earlier).alias("_carry"))
    carry = F.broadcast(carry.select(F.col("_slice").alias("_cs"), *[F.col(c).alias(f"_c_{c}") for c in by],
                                     "_carry"))

    cond = F.col("_slice") == F.col("_cs")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    numbered = local.join(carry, cond, "left")
    rank = (F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).cast("int")
    return numbered.select(*[F.col(c) for c in df.columns], rank.alias(name))


def _ordering_struct(order: list[OrderKey], descending: bool) -> list[Column]:
    parts: list[Column] = []
    for c, d in order:
        nulls_last = d in ("asc_nulls_last", "desc")
        if descending:
            # max(): a non-null value must beat null when nulls go last.
            parts.append((F.col(c).isNotNull() if nulls_last else F.col(c).isNull()).alias(f"_n_{c}"))
        else:
            # min(): null must lose to any value when nulls go last.
            parts.append((F.col(c).isNull() if nulls_last else F.col(c).isNotNull()).alias(f"_n_{c}"))
        parts.append(F.col(c).alias(f"_k_{c}"))
    return parts


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[OrderKey | str],
                    keep: Sequence[str] | None = None, n: int = 1, name: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    For ``n = 1`` with every key in the same direction this is a single
    aggregate of a struct (min or max) that Spark combines map-side, so a hot
    group costs one row per task in the shuffle. Otherwise rows are numbered
    and kept up to ``n``; Spark plans that as a window group limit, which also
    keeps at most ``n`` rows per group in each task before the shuffle.
    ``name``, when given, adds the 1-based position as a column.
    """
    order_n = _normalise(order)
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in by]
    if n > 1 or name:
        ranked = number_rows(df, by, order_n, name="_rn")
        out = ranked.where(F.col("_rn") <= n).select(*by, *keep, F.col("_rn").alias(name or "_rn"))
        return out if name else out.drop("_rn")
    ascending = {d.startswith("asc") for _, d in order_n}
    if len(ascending) == 1:
        descending = not ascending.pop()
        payload = F.struct(*_ordering_struct(order_n, descending),
                           *[F.col(c).alias(c) for c in keep])
        agg = F.max(payload) if descending else F.min(payload)
        return df.groupBy(*by).agg(agg.alias("_first")).select(
            *by, *[F.col(f"_first.{c}").alias(c) for c in keep]
        )
    ranked = number_rows(df, by, order_n, name="_rn")
    return ranked.where(F.col("_rn") == 1).select(*by, *keep)


def group_extremes(df: DataFrame, by: Sequence[str], col: str,
                   max_name: str = "max", min_name: str = "min") -> DataFrame:
    """Largest and smallest non-null ``col`` per group (null when none)."""
    return df.groupBy(*by).agg(F.max(col).alias(max_name), F.min(col).alias(min_name))


def with_group_extremes(df: DataFrame, by: Sequence[str], col: str,
                        max_name: str = "max", min_name: str = "min") -> DataFrame:
    """Every row plus its group's largest and smallest non-null ``col``.

    Computed as a partial aggregate joined back on the group key rather than
    as a whole-group window, so a hot group is not buffered in one task: the
    join is an equi-join that adaptive execution splits when a key is skewed.
    Group keys are compared null-safely.
    """
    ext = group_extremes(df, by, col, max_name, min_name)
    ext = ext.select(*[F.col(b).alias(f"__g_{b}") for b in by], max_name, min_name)
    cond = None
    for b in by:
        term = df[b].eqNullSafe(ext[f"__g_{b}"])
        cond = term if cond is None else cond & term
    return df.join(ext, cond, "inner").select(*[df[c] for c in df.columns], ext[max_name], ext[min_name])
