"""Shared micro-batch processing and state management for the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from marquee.periods import in_periods, list_periods
from marquee.schemas import STRING, schema_of
from marquee.session import cached, create_local_df
from marquee.store.partitioned import PartitionedTable

Transform = Callable[[DataFrame], DataFrame]

_ACTIVE_SLOTS_SCHEMA = schema_of(dt=STRING, side=STRING)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings. A stream checkpoints under ``folder`` and resumes from there on restart.

    ``every`` sets a processing-time trigger (such as ``"3 minutes"``). Without it, the ``availableNow`` trigger is used.
    """

    folder: str
    every: str | None = None

    def each_batch(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` on each micro-batch. A failed batch is replayed on restart."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(batch_handler).trigger(**trigger).start()


def _state_slot_column(slots_by_day: dict[str, str]) -> Column:
    in_slot_a, in_slot_b = (
        in_periods([day for day in slots_by_day if slots_by_day[day] == slot])
        for slot in "ab"
    )
    return when(in_slot_a, "a").when(in_slot_b, "b")


def merge_batch_into_state(
    batch: DataFrame, batch_id: int, config: StreamConfig, compact: Transform
) -> tuple[list[str], DataFrame]:
    """Merge a micro-batch into a stream's daily state. Return the affected days and their accumulated state.

    Each day's state is reduced by ``compact`` to one table, however many batches contributed. It is double-buffered
    across two slots, and a small manifest records the active slot after each batch. A batch writes only to slots that
    are inactive in the previous batch's manifest, so a replay starts from the same state.
    """
    spark = batch.sparkSession
    manifest_dir = f"{config.folder}/sides"
    state_table = PartitionedTable(
        spark,
        f"{config.folder}/state",
        schema_of(batch.schema, side=STRING),
        within=("side",),
    )
    previous_manifest_path = f"{manifest_dir}/{(batch_id - 1) % 2}"
    previous_slots = (
        dict(
            spark.read.schema(_ACTIVE_SLOTS_SCHEMA)
            .parquet(previous_manifest_path)
            .collect()
        )
        if batch_id
        else {}
    )

    def read_state(slots_by_day: dict[str, str]) -> DataFrame:
        return (
            state_table.read(slots_by_day)
            .filter(col("side") == _state_slot_column(slots_by_day))
            .drop("side")
        )

    with cached(batch):
        target_slots = {
            day: "b" if previous_slots.get(day) == "a" else "a"
            for day in list_periods(batch)
        }
        previous_df = read_state(
            {day: previous_slots[day] for day in target_slots if day in previous_slots}
        )
        state_table.replace_folders(
            compact(previous_df.unionByName(batch)).withColumn(
                "side", _state_slot_column(target_slots)
            )
        )
    manifest_df = create_local_df(
        spark, _ACTIVE_SLOTS_SCHEMA, list((previous_slots | target_slots).items())
    )
    manifest_df.coalesce(1).write.mode("overwrite").parquet(
        f"{manifest_dir}/{batch_id % 2}"
    )
    return list(target_slots), read_state(target_slots)


@dataclass(frozen=True)
class DailyTableRefresher:
    """Maintains a daily table as ``rebuild`` applied to all input so far, regardless of arrival order or batching.

    Each micro-batch is pre-aggregated and merged into the daily state, from which the affected partitions are
    rebuilt. The target table is never read as input, so a failure at any point causes no data loss or duplicates.
    """

    run: StreamConfig
    table: PartitionedTable
    condense: Transform
    compact: Transform
    rebuild: Transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        days, state_df = merge_batch_into_state(
            self.condense(batch), batch_id, self.run, self.compact
        )
        if days:
            self.table.replace(self.rebuild(state_df), days)
