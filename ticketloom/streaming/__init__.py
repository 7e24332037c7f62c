"""Structured Streaming jobs that incrementally update the warehouse from incoming files.

Each job starts and returns a streaming query. None sets a watermark, because late data must never be dropped.
Jobs can recover from a failure at any point: Spark replays the uncommitted micro-batch, and every write either
uses the batch's idempotency token or is inherently idempotent.
"""
