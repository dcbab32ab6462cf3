"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a configured writer, which
:func:`orderloom.streaming.runner.start` runs with a checkpoint. Orders can arrive months late and must
not be dropped, so no job sets a watermark. Aggregates are kept in Spark's state store. Per-order state
is as large as the data itself, so it is persisted in tables instead.
"""
