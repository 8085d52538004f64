"""Structured Streaming jobs that incrementally update the batch jobs' tables.

Late data is always accepted: a day's marker can arrive weeks later, and a backfill run can report after a year. A
watermark would drop such rows and a state store without one would grow unbounded, so state that grows with the
data is stored in tables partitioned by day, and each micro-batch reads only the partitions it affects.
"""
