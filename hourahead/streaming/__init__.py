"""Structured Streaming jobs. Each `start_*` function returns the running query.

Each job checkpoints its progress in its output folder, so restarting with the same folder resumes
it without losing or double-counting rows. Without an `interval`, a job processes the available
data and stops; with one, such as "1 minute", it keeps running.

Readings can arrive weeks late and must still be included, so no watermark could safely evict an
aggregate from Spark's state store. Jobs that aggregate or join therefore merge each micro-batch
into a persisted table and keep no in-memory state between batches.
"""
