"""Idempotent batch jobs. Each takes its input and the days or hours to process, and writes its output tables."""
