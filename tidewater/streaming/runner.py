"""Starting streaming queries and running them to the end of their input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchFunction = Callable[[DataFrame, int], None]

# Run once over everything available, then stop; a restart resumes from the checkpoint.
AVAILABLE_NOW = {"availableNow": True}


def for_each_batch(sdf: DataFrame, fn: BatchFunction, checkpoint: str, trigger: dict | None = None,
                   mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Apply batch logic ``fn(batch, batch_id)`` to every micro-batch.

    ``checkpoint`` belongs to this query alone; it records offsets and
    commits, so a restart replays at most the last uncommitted batch, with the
    same batch id.
    """
    writer = (sdf.writeStream.foreachBatch(fn).outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start(sdf: DataFrame, fmt: str, path: str | None, checkpoint: str, trigger: dict | None = None,
          mode: str = "append", name: str | None = None, **options: str) -> StreamingQuery:
    """Start a streaming query into a built-in sink (``parquet``, ``json``,
    ``memory``...) with its own checkpoint."""
    writer = (sdf.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
              .options(**options).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to drain its input; a
    failure inside the query is raised here."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
