"""Storage layout of the chart jobs' tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS
from marquee.store.markers import MarkerLog
from marquee.store.partitioned import BatchLog, PartitionedTable
from marquee.store.snapshots import SnapshotTable

# Within a day, these differ from film to film.
_HIGH_CARDINALITY_COLUMNS = (FILM_KEY, "movie_nm", "sales_amt")


@dataclass(frozen=True)
class ChartStore:
    """Tables for feed responses, each chart stage, the two dimensions, and the markers that coordinate the stages.

    ``labels`` is the dimension used for enrichment; it records when each label became known.
    ``films`` is the dimension published to consumers, with one row per film that has appeared in the enriched chart.
    ``dated_films`` is the dated version of ``films``, which lets a backfill retract a day's contribution.
    """

    responses: BatchLog
    rejected: PartitionedTable
    raw: PartitionedTable
    merged: PartitionedTable
    enriched: PartitionedTable
    labels: SnapshotTable
    films: SnapshotTable
    dated_films: SnapshotTable
    markers: MarkerLog

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, extra_columns: StructType | None = None
    ) -> Self:
        """Create a store with the standard layout under ``root``. All three chart schemas include ``extra_columns``."""
        extra_schema = extra_columns or StructType()
        raw_schema = schemas.schema_of(schemas.LANDED_CHART, extra_schema)
        merged_schema = schemas.schema_of(schemas.MERGED_CHART, extra_schema)
        return cls(
            responses=BatchLog(spark, f"{root}/responses", schemas.RESPONSES),
            rejected=PartitionedTable(
                spark, f"{root}/rejected", schemas.REJECTED_RESPONSES
            ),
            raw=PartitionedTable(
                spark,
                f"{root}/raw",
                raw_schema,
                within=("slice_name",),
                varied=_HIGH_CARDINALITY_COLUMNS,
            ),
            merged=PartitionedTable(
                spark, f"{root}/merged", merged_schema, varied=_HIGH_CARDINALITY_COLUMNS
            ),
            enriched=PartitionedTable(
                spark,
                f"{root}/enriched",
                merged_schema,
                within=LABEL_COLUMNS,
                varied=_HIGH_CARDINALITY_COLUMNS,
            ),
            labels=SnapshotTable(spark, f"{root}/labels", schemas.DATED_LABELS),
            films=SnapshotTable(spark, f"{root}/films", schemas.FILM_LABELS),
            dated_films=SnapshotTable(
                spark, f"{root}/dated_films", schemas.DATED_LABELS
            ),
            markers=MarkerLog(spark, f"{root}/markers"),
        )
