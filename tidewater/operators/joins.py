"""Lookup joins that broadcast the lookup side only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows. Each task counts its own."""
    return df.count() <= max_rows


def lookup_join(left: DataFrame, right: DataFrame, left_on: str | Sequence[str],
                right_on: str | Sequence[str] | None = None, how: str = "inner",
                null_safe: bool = True, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                suffix: str = "_right") -> DataFrame:
    """Enrich ``left`` with the columns of a lookup table ``right``.

    Keys compare with null-safe equality by default (a null key matches a null
    key). The right side's key columns are left out of the result, since they
    equal the left keys; other clashing right columns get ``suffix``.

    The right side is broadcast only when it is proven to hold at most
    ``max_broadcast_rows`` rows; otherwise the plan is left to the optimizer
    and adaptive execution, which shuffle both sides and split skewed keys.
    """
    lk = [left_on] if isinstance(left_on, str) else list(left_on)
    rk = lk if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    if len(lk) != len(rk):
        raise ValueError("left_on and right_on must name the same number of columns")

    r_keys = [f"__rk{i}" for i in range(len(rk))]
    r_cols = [c for c in right.columns if c not in rk]
    renamed = {c: (c + suffix if c in left.columns else c) for c in r_cols}
    r = right.select(
        *[F.col(k).alias(a) for k, a in zip(rk, r_keys)],
        *[F.col(c).alias(renamed[c]) for c in r_cols],
    )
    # A streaming lookup side cannot be counted; its plan is left to Spark.
    if max_broadcast_rows is not None and not right.isStreaming and fits_broadcast(right, max_broadcast_rows):
        r = F.broadcast(r)

    cond = None
    for lc, rc in zip(lk, r_keys):
        term = left[lc].eqNullSafe(r[rc]) if null_safe else (left[lc] == r[rc])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    return joined.select(*[left[c] for c in left.columns], *[r[renamed[c]] for c in r_cols])
