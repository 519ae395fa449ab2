"""Following references from row to row, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.storage import shared_root


def chain_ends(links: DataFrame) -> DataFrame:
    """``id`` and ``end`` for links (``id``, ``next``), one per id: where following ``next``
    stops, at an id that has no link itself. Chains that run into a circle are left out.

    Every step doubles how far each link reaches, so a chain of a million links
    takes twenty steps. Each step's links are checkpointed to the shared folder."""
    shared_root(links.sparkSession)
    reached, open_before = links.select("id", F.col("next").alias("end")), None
    while True:
        further = reached.select(F.col("id").alias("_id"), F.col("end").alias("_end"))
        reached = reached.join(further, F.col("end") == F.col("_id"), "left").checkpoint()
        still_open = reached.where("_id is not null").count()
        # As long as a chain is unfinished, some of its links arrive in every step; only circles never do.
        if still_open in (0, open_before):
            return reached.where("_id is null").select("id", "end")
        open_before = still_open
        reached = reached.select("id", F.coalesce("_end", "end").alias("end"))
