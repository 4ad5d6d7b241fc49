"""Structured Streaming jobs, replay-safe sinks and bounded-run helpers.

Every durable sink here tolerates a replayed micro-batch: file sinks commit
through the checkpoint, batch-partitioned tables overwrite the batch's own
partition, upsert logs keep the latest version per key, and the JDBC sink
appends only rows not yet stored for that batch.
"""
