"""Ingest and merge a feed sliced by custom request parameters."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS
from marquee.functions.slices import extract_parameter_value
from marquee.operators.merge import merge_slices
from marquee.periods import in_periods, list_periods
from marquee.schemas import LANDED_CHART, MERGED_CHART, STRING, schema_of
from marquee.sources.mixed_layout import read_by_request, write_by_request
from marquee.sources.responses import (
    RECORD_PATH,
    latest_usable_responses,
    validate_responses,
    parse_records,
)
from marquee.store.markers import MERGE, MarkerLog
from marquee.store.partitioned import PartitionedTable
from marquee.store.scratch import ScratchSpace

_RECORD_SCHEMA = StructType(
    [
        field
        for field in LANDED_CHART
        if field.name not in ("dt", "slice_name", *LABEL_COLUMNS)
    ]
)
_RANK_SCHEMA = StructType([MERGED_CHART["rnum"], MERGED_CHART["chart_rank"]])
_METRIC_SCHEMA = StructType(
    [
        field
        for field in MERGED_CHART
        if field.name not in (*LABEL_COLUMNS, *_RANK_SCHEMA.names)
    ]
)


@dataclass(frozen=True)
class SlicedChart:
    """Raw and merged chart tables under ``root``, for requests with any number of parameters, such as ``a=1&b=2``.

    ``labels`` maps request parameters to string label columns. Labels are propagated across records with the same
    day and ``key``. Parameters not listed in ``labels`` are kept in the raw chart.
    """

    spark: SparkSession
    root: str
    labels: Mapping[str, str]
    key: str = FILM_KEY

    @property
    def merged(self) -> PartitionedTable:
        """The merged chart table, partitioned by day."""
        labelled_schema = schema_of(
            _METRIC_SCHEMA, **dict.fromkeys(self.labels.values(), STRING)
        )
        return PartitionedTable(
            self.spark, f"{self.root}/merged", schema_of(labelled_schema, _RANK_SCHEMA)
        )

    def raw(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the raw records for ``days`` (default: all days) and add their label columns."""
        labels = {
            column: extract_parameter_value(col("url_param"), param)
            for param, column in self.labels.items()
        }
        return (
            read_by_request(self.spark, f"{self.root}/raw", _RECORD_SCHEMA, days)
            .withColumns(labels)
            .drop("url_param")
        )

    def load(
        self,
        responses: DataFrame,
        days: Collection[str],
        record_path: str = RECORD_PATH,
    ) -> list[str]:
        """Overwrite and merge any of ``days`` that have responses, mark them as merged and return them.

        Uses the latest usable response to each request. There is no expected set of slices to check for
        completeness, so each day is merged from whichever slices are available.
        """
        responses = responses.filter(in_periods(days))
        response_days = list_periods(responses)
        markers = MarkerLog(self.spark, f"{self.root}/markers")
        with ScratchSpace(self.spark) as scratch:
            records = scratch.keep(
                parse_records(
                    latest_usable_responses(validate_responses(responses, record_path))
                )
            )
            with markers.writing(MERGE, response_days):
                PartitionedTable(
                    self.spark, f"{self.root}/raw", schema_of(_RECORD_SCHEMA, dt=STRING)
                ).clear(response_days)
                write_by_request(records, f"{self.root}/raw")
                self.merged.replace(
                    merge_slices(
                        self.raw(response_days), self.key, list(self.labels.values())
                    ),
                    response_days,
                )
        return response_days
