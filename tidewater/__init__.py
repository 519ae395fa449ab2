"""tidewater: batch table work and a person-message ingest pipeline on Spark.

Every operator is a plain function from DataFrame to DataFrame (or a small job
that composes such functions), so pipelines compose with ``df.transform`` and
run unchanged on batch and streaming input wherever Spark allows.

Sub-packages:

* ``sources``   -- file, stream and topic readers
* ``sinks``     -- file, table and lake writers, replay-safe fan-out
* ``functions`` -- column-level record, JSON, text and time helpers
* ``operators`` -- relational operators: filters, joins, aggregates, ranking
* ``streaming`` -- event time, windows, micro-batch runners and pipelines
* ``plans``     -- named jobs over the person topic, orders, users, trains,
  residents, staff, text and JSON documents

Modules: ``schemas`` (declared record schemas), ``storage`` (the shared
folder jobs write under), ``synthetic`` (a repeatable person generator).
``python -m tidewater JOB INPUT`` runs one job from the command line.
"""

__version__ = "0.1.0"
