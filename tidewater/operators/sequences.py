"""Running values along an ordered sequence, split into blocks so no single
task has to walk a whole sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def max_before(df: DataFrame, group: Sequence[str], order: str, value: str,
               name: str = "max_before", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add, to every row, the greatest ``value`` among rows of the same
    ``group`` with a smaller ``order`` (null for the first row of a group).

    ``order`` is an integer position such as a message offset. The sequence is
    cut into blocks of ``block_size`` positions: a small per-block maximum
    table gives each block the maximum of all blocks before it, and each
    block then scans only its own rows. A group as long as a third of the data
    is therefore spread over many tasks instead of one.
    """
    group = list(group)
    # A block number that is never null lets both uses of ``df`` share one scan.
    blocked = df.withColumn("_blk", F.expr(f"coalesce(`{order}` div {int(block_size)}, 0)"))
    per_block = blocked.groupBy(*group, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, "_blk", F.max("_bmax").over(earlier).alias("_carry"))

    inside = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value).over(inside))
    joined = local.join(carry, on=[*group, "_blk"], how="inner")
    return joined.withColumn(name, F.greatest("_carry", "_local")).drop("_blk", "_carry", "_local")
