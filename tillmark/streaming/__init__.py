"""Structured Streaming jobs that incrementally update stored tables.

The cost of a micro-batch is roughly proportional to its size: it is either appended or rewrites only the affected
partitions. Late data is always accepted, so no watermark is needed. Each batch is committed with its query ID and
batch ID, so replays after a restart are idempotent and a stream that has lost its checkpoint fails.
"""
