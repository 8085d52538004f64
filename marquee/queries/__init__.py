"""Predefined queries: functions of ``(spark, data_dir)`` that run one job or report on a directory of input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back. The
``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""

from marquee.periods import day_range

# Date ranges covered by the chart jobs and the page-view jobs.
CHART_YEAR = day_range("2024-01-01", "2025-01-01")
DUMP_MONTH = day_range("2024-03-01", "2024-04-01")
