"""Structured Streaming jobs that incrementally update warehouse tables.

Postings can arrive weeks late and must still be processed, so they cannot be dropped by a
watermark. Without one, Spark's state store would grow without bound, so these jobs keep their state
in warehouse tables instead. Each micro-batch looks up only the affected rows and appends its
changes, so write volume does not grow with the table's history.
"""
