"""Streaming jobs that incrementally update tables as files arrive.

Arbitrarily late rows are accepted, so no watermark could ever evict Spark's built-in state. State is
persisted in tables instead, where each micro-batch either appends or rewrites only the affected date partitions.
"""
