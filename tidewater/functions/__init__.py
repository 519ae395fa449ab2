"""Column-level helpers for records, JSON, text and time."""
