"""Mix sources to target weights along a time-varying curriculum.

Each source gets a share of all words by its weight, at most ``max_repeats``
times its own words; what exceeds that is shared out again by weight. Its documents
are then dealt over the training run. A source's weight may rise or fall
during the run: its schedule is a line, whose integral up to time ``t`` is the
part of its words needed by ``t``. Inverting that integral at a document's
place in the source's word sequence gives the document's training position,
and sorting by position gives the training order.

The word sequence of a source is its documents in the order of a hash, so
reruns agree. Running totals are kept per slice of the hash range, so a
source that holds most of the corpus is spread over many tasks.

Null and empty texts have no words: they are placed like others, up to ``max_repeats``
times, and use nothing of a target. Null is a source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import ROW_ID, WORD, documents, narrow, stored, told_apart

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
#: How much a source's weight grows over the run, relative to its mean; -2 to 2, repeating.
RAMPS = (-1.0, 0.0, 1.0)
MAX_REPEATS = 3
SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (``source``, ``size``): its words, target and ramp.

    A source is capped when its fair share exceeds its limit. In order of
    limit per weight, the capped ones come first, so one pass of running
    totals finds the share per weight that is left for the others.
    """
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("number") % len(values) + 1).cast("int"))
    by_name, by_limit = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("limit_per_weight", "number")
    everything = Window.partitionBy(F.lit(1))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumns({"weight": pick(weights), "ramp": pick(ramps), "most": max_repeats * F.col("source_size")})
        .withColumn("limit_per_weight", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.sum("most").over(by_limit) + F.col("most"))
        .withColumn("share", F.col("left") / (F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")))
        .withColumn("share", F.max(F.when(F.col("share") <= F.col("limit_per_weight"), F.col("share"))).over(everything))
        .withColumn("target", F.least(F.col("weight") * F.coalesce("share", F.lit(0.0)), F.col("most").cast("double")))
        .select("source", "number", "source_size", "target", "ramp")
    )


def schedule_time(part: Column, ramp: Column) -> Column:
    """The time in 0..1 by which a source has used ``part`` of its words, when
    its weight runs in a line from ``1 - ramp / 2`` to ``1 + ramp / 2``."""
    start = 1 - ramp / 2
    curved = (F.sqrt(start * start + 2 * ramp * part) - start) / ramp
    return F.when(ramp == 0, part).otherwise(curved)


def draw(docs: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS,
         max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: how many of its words the mix takes.

    ``taken`` counts repeats, and the document at the end of a source's
    demand is taken in part, so a source's taken words equal its target
    to the word. ``copies`` is the number of whole repeats for mixes of
    undivided documents, and ``positions`` their training positions. ``reads`` has the
    position and number of the words of each repeat, the one taken in part included.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(docs.select(F.col("doc_id").cast("long"), "source", size.alias("size"), order.alias("order")), "sizes")
    targets = source_targets(sized, weights, ramps, max_repeats).withColumnRenamed("source", "of_source")
    targets = narrow(stored(targets, "targets"))
    sized = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("source", "of_source")
    sized = sized.withColumn("slice", F.shiftright("order", 64 - (SLICES - 1).bit_length()))

    ahead = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sized.groupBy("number", "slice").agg(F.sum("size").alias("words"))
    slices = slices.select("number", "slice", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("before_slice"))
    within = Window.partitionBy("number", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("place", F.coalesce(F.sum("size").over(within), F.lit(0))).join(slices, ["number", "slice"])

    place, demand = F.col("place") + F.col("before_slice"), F.round("target").cast("long")
    repeats = F.array(*[place + k * F.col("source_size") for k in range(max_repeats)])
    position = lambda at: schedule_time(at / F.col("target"), F.col("ramp"))
    words = lambda at: F.greatest(F.lit(0), F.least(F.col("size"), demand - at))
    taken = F.aggregate(repeats, F.lit(0).cast("long"), lambda total, at: total + words(at))
    reads = F.transform(F.filter(repeats, lambda at: words(at) > 0), lambda at: F.struct(position(at).alias("position"), words(at).alias("words")))
    whole = F.filter(repeats, lambda at: 2 * at + F.col("size") < 2 * demand)
    return placed.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), F.size(whole).alias("copies"),
        F.transform(whole, position).alias("positions"), reads.alias("reads"),
    )


def run_in_order(drawn: DataFrame) -> DataFrame:
    """The rows of ``drawn`` after dealing their words to the training run, in the order
    of their positions: ``taken`` counts the words that the run has of a row, and ``starts``
    says how many words of the run come before each of its repeats."""
    drawn = stored(drawn.withColumn(ROW_ID, F.monotonically_increasing_id()), "drawn")
    run = drawn.select(ROW_ID, F.explode("reads").alias("_read")).select(ROW_ID, "_read.*")
    run = run.withColumn("slice", F.floor(F.col("position") * SLICES))
    ahead = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row a slice
    slices = run.groupBy("slice").agg(F.sum("words").alias("words"))
    slices = slices.select("slice", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("before_slice"))
    within = Window.partitionBy("slice").orderBy("position", ROW_ID).rowsBetween(Window.unboundedPreceding, -1)
    run = run.withColumn("before", F.coalesce(F.sum("words").over(within), F.lit(0))).join(F.broadcast(slices), "slice")
    read = run.groupBy(ROW_ID).agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.col("before") + F.col("before_slice"))).alias("starts"))
    taken, starts = F.coalesce("taken", F.lit(0).cast("long")), F.coalesce("starts", F.array().cast("array<long>"))
    rows = drawn.drop("taken", "reads").join(read, ROW_ID, "left")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies", "positions", starts.alias("starts"))


def placed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix repeats it,
    with their place in the run, from 0 to 1, as ``position``. It keeps the order
    where files are read back in another one."""
    columns, docs = [c for c in docs.columns if c != "position"], told_apart(docs)
    drawn = draw(docs.select(F.col(ROW_ID).alias("doc_id"), "text", "source")).where("copies > 0")
    drawn = drawn.groupBy(F.col("doc_id").alias(ROW_ID)).agg(F.max("positions").alias("_places"))
    ordered = docs.join(narrow(stored(drawn, "mix")), ROW_ID).withColumn("position", F.explode("_places"))
    return ordered.orderBy("position", ROW_ID).select(*columns, "position")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix repeats it."""
    return placed_documents(docs).select(docs.columns)


def draw_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the words that the training run takes of it, and where in the run they are."""
    return run_in_order(draw(documents(spark, tables)))
