"""Structured Streaming jobs and idempotent sinks.

Sources are any streaming DataFrame (a landed-file folder, Kafka, ...).
Sinks are written from ``foreachBatch`` into folders named by batch id, so a
replayed batch rewrites its own folder instead of adding to totals, and the
checkpoint commits a batch only after its folder is written.
"""
