"""Running a user's own code on each day's rows."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_per_day(
    rows: DataFrame,
    code: Callable[..., pa.Table],
    schema: StructType,
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Call ``code(batches, **arguments)`` once for each ``dt`` and put the tables that it returns together.

    ``batches`` yields all rows of the day as Arrow record batches, in no particular order and whatever its size, so
    code that keeps only running results needs no memory for the day. Code that wants it whole can call
    ``pa.Table.from_batches``. All days share one plan, in which a task takes one day at a time.
    """
    layout = to_arrow_schema(schema)

    def one_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = code(batches, **(arguments or {}))
        if result.num_rows:
            yield from result.select(layout.names).cast(layout).to_batches()

    return rows.groupBy("dt").applyInArrow(one_day, schema)
