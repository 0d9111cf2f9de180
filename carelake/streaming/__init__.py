"""Structured Streaming jobs that read from landing directories.

No job uses a watermark, because late data must be processed regardless of age. Aggregates stay
small and are kept in Spark's state store. Deduplication state grows with the full history, so it
is kept in partitioned tables, and each micro-batch reads only the partitions it affects.
"""
