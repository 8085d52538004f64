"""Thresholds at which jobs switch to execution plans for large data. They never affect results.

Unless explicitly configured, each threshold is derived from the cluster's advisory partition size.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_UNITS = ("", "k", "m", "g", "t", "p")
# Heap memory that Spark reserves before applying spark.memory.fraction.
_RESERVED_BYTES = 300 * 2**20


def _parse_bytes(size: str) -> int:
    amount, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", size.strip().lower()
    ).groups()
    return int(amount) * 1024 ** _UNITS.index(unit)


def get_size_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size setting, such as ``64MB``, in bytes."""
    return _parse_bytes(spark.conf.get(key))


@dataclass(frozen=True)
class ConfigLimit:
    """An integer setting that defaults to the advisory partition size divided by ``divisor``."""

    key: str
    divisor: int

    def get(self, spark: SparkSession) -> int:
        """Return the effective value for the session."""
        return int(
            spark.conf.get(self.key, None)
            or max(get_size_bytes(spark, TASK_SIZE) // self.divisor, 1)
        )


# Maximum rows of one day or week to sort in a single task, assuming 320 bytes per row.
ROWS_PER_TASK = ConfigLimit("spark.marquee.rowsPerTask", 320)
# Join or window keys with more rows are salted into buckets of this size. A task can handle ten buckets.
ROWS_PER_SALT = ConfigLimit("spark.marquee.rowsPerSalt", 3200)
# Maximum size of a lookup table that is broadcast instead of shuffled.
BROADCAST_BYTES = ConfigLimit("spark.marquee.broadcastBytes", 1)


def max_rows_in_memory(spark: SparkSession) -> int:
    """Estimate how many rows a task can sort without spilling while all cores are busy.

    An explicitly configured ``ROWS_PER_TASK`` overrides the estimate.
    """
    if spark.conf.get(ROWS_PER_TASK.key, None):
        return ROWS_PER_TASK.get(spark)
    sc = spark.sparkContext
    jvm_sc = spark.sparkContext._jsc.sc()
    heap = _parse_bytes(
        spark.conf.get(
            "spark.driver.memory" if jvm_sc.isLocal() else "spark.executor.memory", "1g"
        )
    )
    unified_memory = max(heap - _RESERVED_BYTES, 0) * float(
        spark.conf.get("spark.memory.fraction", "0.6")
    )
    # The driver is listed among the executors, but runs tasks only in local mode.
    num_executors = max(jvm_sc.getExecutorMemoryStatus().size() - 1, 1)
    return int(
        unified_memory * num_executors / sc.defaultParallelism / ROWS_PER_TASK.divisor
    )
