"""Structured Streaming jobs over a landing folder of monthly trip files.

Every job reads new landing files with Spark's file source, whose checkpoint
records which files each micro-batch took, and does its work in ``foreachBatch``
with writes that are idempotent per batch. A restart replays at most the batch
that was in flight, and replaying it rewrites the same partitions, so nothing is
lost or counted twice.
"""
