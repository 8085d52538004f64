"""Parquet storage for idempotent jobs: time-partitioned tables, versioned snapshots and the completion marker log.

Each table assumes one writer at a time. All writes and overwrites go through Spark's own file writer.
"""
