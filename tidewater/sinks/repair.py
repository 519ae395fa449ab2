"""Find which rows a sink lost or holds too often, and mend it.

The rows that should be there are compared with those the sinks hold as counts of
each distinct row, told apart by a hash of 128 bits, so repeated rows must be there as often as expected.
Only rows that differ are stored. Surplus copies are taken out of
the newest batches that hold them, and only those batches are rewritten. Missing
rows are added as a batch of their own, numbered below 0, where no ingest
replaces it. A repair that stops midway loses nothing: the next one compares anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks.compaction import utc_day
from tidewater.sinks.fanout import Sink
from tidewater.sinks.files import BATCH_COLUMN, replace_batch


@dataclass(frozen=True)
class SinkRepair:
    """Repairs of folders with batches to the ``rows`` they should hold, which all have the
    columns of ``schema``. ``state`` is an empty folder for what the comparisons find.

    Lake tables with transactions of their own do not diverge this way and are refused."""

    rows: DataFrame
    schema: T.StructType
    state: str

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.state}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.state}/{name}")

    def _marks(self) -> list[Column]:
        """Two hashes of 64 bits, by which rows are told apart: equal rows have equal ones, and nulls count as values."""
        parts = [*map(F.col, self.schema.names), *[F.isnull(name) for name in self.schema.names]]
        return [F.xxhash64(*parts).alias("mark"), F.xxhash64(*reversed(parts)).alias("second_mark")]

    def _held(self, sink: Sink) -> DataFrame:
        return sink.read(self.spark, T.StructType([*self.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]))

    def _compared(self, sinks: list[Sink], time: str) -> DataFrame:
        """Where sinks, given by number, differ: one line for each distinct row that lacks ``missing`` copies, with
        the ``row``, and one for each batch that holds ``n`` copies of a row, of which only ``kept`` are expected.

        All sinks are compared in one shuffle, in which only expected rows have their values."""
        row, mark, batch = F.struct(*self.schema.names), ["mark", "second_mark"], F.col(BATCH_COLUMN)
        lines = self.rows.select(*self._marks(), utc_day(time).alias("day"), F.lit(-1).alias("sink"), F.lit(None).cast("long").alias(BATCH_COLUMN), row.alias("row"))
        for number, sink in enumerate(sinks):
            lines = lines.unionByName(self._held(sink).select(
                *self._marks(), utc_day(time).alias("day"), F.lit(number).alias("sink"), BATCH_COLUMN, F.lit(None).cast(self.schema).alias("row")))
        lines = lines.repartition(*mark).groupBy(*mark, "day", "sink", BATCH_COLUMN).agg(F.count(F.lit(1)).alias("n"), F.first("row").alias("row"))

        # A window has one line a sink and batch, however often a row is repeated.
        same = Window.partitionBy(*mark)
        earlier = Window.partitionBy(*mark, "sink").orderBy(BATCH_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
        copies = lambda number: F.coalesce(F.sum(F.when(F.col("sink") == number, F.col("n"))).over(same), F.lit(0))
        left = F.greatest(F.col("expected") - F.coalesce(F.sum("n").over(earlier), F.lit(0)), F.lit(0))
        lines = lines.withColumns({"expected": copies(-1), "there": F.array(*map(copies, range(len(sinks))))}).withColumn("kept", F.least("n", left))
        lacking = F.transform("there", lambda there, number: F.struct(number.alias("sink"), (F.col("n") - there).alias("missing")))
        own = F.array(F.struct("sink", F.lit(0).cast("long").alias("missing")))
        found = F.when(F.col("sink") < 0, F.filter(lacking, lambda x: x.missing > 0)).when(F.col("kept") < F.col("n"), own)
        return lines.select(*mark, "day", BATCH_COLUMN, "n", "kept", "row", F.explode(found).alias("found")).select(
            "found.*", *mark, "day", BATCH_COLUMN, F.when(F.col("found.missing") == 0, F.col("n")).alias("n"),
            F.when(F.col("found.missing") == 0, F.col("kept")).alias("kept"), "row")

    def _mend(self, lines: DataFrame, sink: Sink) -> None:
        copies = lambda part, n: part.withColumn("_copy", F.explode(F.sequence(F.lit(1), n))).select(*self.schema.names)
        batches = [r[0] for r in lines.where("missing = 0").select(BATCH_COLUMN).distinct().collect()]  # a few
        held = self._held(sink)
        oldest = held.agg(F.min(BATCH_COLUMN)).first()[0]
        for batch in batches:
            surplus = lines.where((F.col("missing") == 0) & (F.col(BATCH_COLUMN) == batch)).select("mark", "second_mark", "kept")
            own = held.where(F.col(BATCH_COLUMN) == batch).select(*self.schema.names, *self._marks())
            own = own.join(surplus, ["mark", "second_mark"], "left")
            own = own.groupBy(*self.schema.names, "kept").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.coalesce("kept", "n")).where("n > 0")
            rows = self._stored(copies(own, F.col("n")), f"batch-{sink.kind}-{batch}")
            replace_batch(rows, sink.path, self._format(sink), batch, **sink.options)
        missing = lines.where("missing > 0")
        if not missing.isEmpty():
            sink.write(copies(missing.select("row.*", "missing"), F.col("missing")), min(oldest or 0, 0) - 1)

    @staticmethod
    def _format(sink: Sink) -> str:
        return sink.fmt if sink.kind == "lake" else sink.kind

    def run(self, sinks: list[Sink], time: str = "timestamp") -> DataFrame:
        """Mend every sink. Returns, per sink and UTC day with expected rows, the rows ``expected``, ``stored``
        before, ``missing`` and ``surplus``, and those read back from the ``mended`` sink."""
        if any(self._format(sink) == "delta" for sink in sinks):
            raise ValueError("a Delta table commits each batch once and has no batches to replace")
        count = lambda values: F.coalesce(F.sum(values), F.lit(0))
        found = self._stored(self._compared(sinks, time), "differences")
        reports = []
        for number, sink in enumerate(sinks):
            per_day = lambda name: sink.read(self.spark, self.schema).groupBy(utc_day(time).alias("day")).agg(F.count(F.lit(1)).alias(name))
            stored, lines = self._stored(per_day("stored"), f"stored-{sink.kind}"), found.where(F.col("sink") == number)
            self._mend(lines, sink)
            differences = lines.groupBy("day").agg(count("missing").alias("missing"), count(F.col("n") - F.col("kept")).alias("surplus"))
            days = stored.unionByName(differences, True).unionByName(per_day("mended"), True)
            days = days.groupBy("day").agg(*[count(name).alias(name) for name in ("stored", "missing", "surplus", "mended")])
            expected = (F.col("stored") + F.col("missing") - F.col("surplus")).alias("expected")
            reports.append(days.select(F.lit(sink.kind).alias("sink"), "day", expected, "stored", "missing", "surplus", "mended").where("expected > 0"))
        result = reports[0]
        for report in reports[1:]:
            result = result.unionByName(report)
        return result
