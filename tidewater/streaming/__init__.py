"""Event time, windows, micro-batch runners and the publish and ingest pipelines."""
