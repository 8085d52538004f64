"""Parquet tables partitioned by day, hour or month."""

import dataclasses
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from marquee.periods import in_periods
from marquee.schemas import STRING, schema_of
from marquee.session import run_concurrently, create_local_df, using_settings
from marquee.store.folders import (
    WRITE_OPTIONS,
    find_data_file,
    exists,
    list_matching_paths,
    read_glob,
)
from marquee.store.scratch import ScratchSpace

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionGranularity:
    """Maps period keys to partition directories. ``levels`` gives each partition column's width in digits."""

    levels: Mapping[str, int]

    @property
    def key_sql(self) -> str:
        """SQL expression for a row's period key."""
        return (
            f"concat({', '.join(self.levels)})"
            if len(self.levels) > 1
            else next(iter(self.levels))
        )

    def folder(self, period: str) -> str:
        """Return a period's relative partition path. Malformed keys are rejected so they never reach a path."""
        key_match = re.fullmatch(
            "".join(f"([0-9]{{{width}}})" for width in self.levels.values()), period
        )
        if key_match is None:
            raise ValueError(
                f"{period!r} is not a key of {sum(self.levels.values())} digits"
            )
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.levels, key_match.groups())
        )

    def pattern(self, periods: Iterable[str] | None = None) -> str:
        """Return a glob matching the partitions of ``periods`` (all periods by default)."""
        if periods is None:
            return "/".join(f"{column}=*" for column in self.levels)
        return (
            "{" + ",".join(self.folder(period) for period in sorted(set(periods))) + "}"
        )

    def period(self, partition_path: str) -> str:
        """Extract the period key from a relative partition or subpartition path."""
        return "".join(
            segment.partition("=")[2]
            for segment in partition_path.split("/")[: len(self.levels)]
        )


MONTHLY = PartitionGranularity({"month_key": 6})
DAILY = PartitionGranularity({"dt": 8})
HOURLY = PartitionGranularity({"year": 4, "month": 2, "day": 2, "hour": 2})


def write_partitions(
    df: DataFrame,
    root: str,
    grain: PartitionGranularity,
    subpartition_columns: Sequence[str] = (),
    overwrite: bool = False,
    rebalance: bool = True,
    file_format: str = "parquet",
    options: Mapping[str, str] = WRITE_OPTIONS,
) -> None:
    """Write ``df`` to Hive-style partitions. ``overwrite`` replaces only the leaf partitions that receive rows.

    Rebalancing assigns a small period to one task and splits a large one across as many as needed. Creating a
    directory has a fixed cost regardless of data size, so small outputs are not coalesced into fewer tasks than cores.
    """
    if rebalance:
        df = df.hint("rebalance", *grain.levels)
    writer = df.write.format(file_format).partitionBy(
        *grain.levels, *subpartition_columns
    )
    writer = writer.mode("overwrite" if overwrite else "append").options(**options)
    with using_settings(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"},
    ):
        writer.option("partitionOverwriteMode", "dynamic").save(root)


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is read and overwritten by period, optionally subpartitioned by the ``within`` columns.

    Rows are shuffled by period before writing. ``rebalance`` can be disabled when each task already holds many
    rows from only a few periods. ``varied`` lists columns with high cardinality within a partition. Dictionary
    encoding is disabled for them, since Parquet would build a dictionary in every file only to discard it.
    """

    spark: SparkSession
    root: str
    schema: StructType
    grain: PartitionGranularity = DAILY
    within: tuple[str, ...] = ()
    rebalance: bool = True
    varied: tuple[str, ...] = ()

    @property
    def _folder_columns(self) -> list[str]:
        return [*self.grain.levels, *self.within]

    @property
    def _options(self) -> dict[str, str]:
        return WRITE_OPTIONS | {
            f"parquet.enable.dictionary#{column}": "false" for column in self.varied
        }

    def widened(self, schema: StructType) -> Self:
        """Return a copy of this table definition extended with any new columns from ``schema``."""
        new_fields = StructType(
            [field for field in schema if field.name not in self.schema.names]
        )
        return dataclasses.replace(self, schema=schema_of(self.schema, new_fields))

    def folders(
        self, periods: Collection[str] | None = None, *subpartition_globs: str
    ) -> list[str]:
        """List existing partitions of ``periods`` (all by default), or their subpartitions matching the given globs."""
        return list_matching_paths(
            self.spark,
            self.root,
            "/".join([self.grain.pattern(periods), *subpartition_globs]),
        )

    def periods(self, among: Collection[str] | None = None) -> list[str]:
        """Return the sorted keys of the stored periods."""
        return sorted(self.grain.period(path) for path in self.folders(among))

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read ``periods`` (all by default) without listing or opening files in other partitions."""
        pattern = None if periods is None else self.grain.pattern(periods)
        return read_glob(self.spark, self.root, pattern, self.schema).select(
            self.schema.names
        )

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        staged: bool = False,
    ) -> None:
        """Overwrite the partitions of ``periods`` with ``df``, leaving all other partitions untouched.

        A listed period with no rows is truncated, and a row outside the listed periods raises an error. By default,
        the periods present in ``df`` are overwritten. Existing data is modified only after ``df`` is fully computed,
        so ``df`` may read from this table and a failed computation causes no data loss. To guarantee this,
        subpartitioned tables stage ``df`` in scratch space, unless ``staged`` says it is already materialized in files.
        """
        df = df.select(self.schema.names)
        if periods is not None:
            df = self._confined(df, periods)
        if not self.periods(among=periods):
            self.replace_folders(df)
        elif not self.within:
            self._swap_plain_periods(df, periods or ())
        else:
            with ScratchSpace(self.spark) as scratch:
                df = (
                    df
                    if staged
                    else scratch.keep(df.sortWithinPartitions(*self.grain.levels))
                )
                self._swap_nested_periods(df, periods)

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite only the leaf partitions present in ``df``. A new table is written in append mode."""
        df = df.select(self.schema.names)
        overwrite = exists(self.spark, self.root)
        write_partitions(
            df,
            self.root,
            self.grain,
            self.within,
            overwrite,
            self.rebalance,
            options=self._options,
        )

    def clear(self, periods: Collection[str]) -> None:
        """Truncate the partitions of ``periods``, including any subpartitions."""
        self._overwrite_whole(
            create_local_df(self.spark, self.schema), self.periods(among=periods)
        )

    def _path(self, period: str) -> str:
        return f"{self.root}/{self.grain.folder(period)}"

    def _confined(self, df: DataFrame, periods: Collection[str]) -> DataFrame:
        column = self._folder_columns[0]
        key_sql = self.grain.key_sql
        period_error = raise_error(
            concat(lit("row outside the periods being replaced: "), expr(key_sql))
        )
        return df.withColumn(
            column,
            when(in_periods(periods, key_sql), col(column)).otherwise(period_error),
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        partitions = df.select(self._folder_columns).distinct().collect()
        return [
            "/".join(
                f"{name}={value or NULL_PARTITION}"
                for name, value in row.asDict().items()
            )
            for row in partitions
        ]

    def _by_period(self, partition_paths: Iterable[str]) -> dict[str, set[str]]:
        paths_by_period = defaultdict(set)
        for path in partition_paths:
            paths_by_period[self.grain.period(path)].add(path)
        return paths_by_period

    def _swap_plain_periods(self, df: DataFrame, periods: Collection[str]) -> None:
        """Run one dynamic overwrite, then truncate any of ``periods`` whose old files remain, as they got no rows."""
        old_files = {
            period: find_data_file(self.spark, self._path(period), ".parquet")
            for period in self.periods(among=periods)
        }
        self.replace_folders(df)
        self.clear(
            [
                period
                for period, file in old_files.items()
                if file and exists(self.spark, file[0])
            ]
        )

    def _swap_nested_periods(
        self, staged: DataFrame, periods: Collection[str] | None
    ) -> None:
        """Overwrite subpartitioned periods, using static overwrite for those with stale subpartitions.

        One dynamic overwrite handles most periods, but it would retain an existing subpartition that receives no
        new rows, such as the null-label subpartition of a day whose labels have since been backfilled.
        """
        incoming_paths = self._by_period(self._folders_of(staged))
        subpartition_globs = [f"{column}=*" for column in self.within]
        existing_paths = self._by_period(
            self.folders(
                incoming_paths if periods is None else periods, *subpartition_globs
            )
        )
        stale_periods = [
            period
            for period, paths in existing_paths.items()
            if paths - incoming_paths[period]
        ]
        self._overwrite_whole(staged, stale_periods)
        self.replace_folders(
            staged.filter(~in_periods(stale_periods, self.grain.key_sql))
        )

    def _overwrite_whole(self, df: DataFrame, periods: Iterable[str]) -> None:
        """Statically overwrite each period with its rows from ``df``. Spark writes nothing if it cannot clear the path."""

        def overwrite_partition(period: str) -> None:
            partition_df = df.filter(in_periods([period], self.grain.key_sql)).drop(
                *self.grain.levels
            )
            writer = (
                partition_df.hint("rebalance", *self.within)
                .write.partitionBy(*self.within)
                .options(**self._options)
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                self._path(period)
            )

        run_concurrently(self.spark, overwrite_partition, periods)


class BatchLog:
    """A table partitioned by period and batch name. Re-adding a batch overwrites it, so replays are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        grain: PartitionGranularity = DAILY,
    ):
        self._table = PartitionedTable(
            spark, root, schema_of(schema, batch=STRING), grain, within=("batch",)
        )

    def add(self, df: DataFrame, batch_name: str) -> list[str]:
        """Write ``df`` as the named batch and return the periods that received rows."""
        table = self._table
        table.replace_folders(df.withColumn("batch", lit(batch_name)))
        return sorted(
            table.grain.period(path)
            for path in table.folders(None, f"batch={batch_name}")
        )

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read all batches for ``periods`` (all periods by default)."""
        return self._table.read(periods).drop("batch")
