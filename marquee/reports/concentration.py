"""Audience concentration metrics per slice, computed one day at a time through ``apply_per_day``."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc

from marquee.schemas import DOUBLE, LONG, STRING, schema_of

CONCENTRATION = schema_of(
    dt=STRING,
    slice_name=STRING,
    row_count=LONG,
    audience=LONG,
    median_audience=DOUBLE,
    rows_for_half=LONG,
    top_share=DOUBLE,
)


def _concentration_metrics(histogram: Counter, portion: float) -> tuple:
    """Compute a slice's metrics from its row counts per audience value, using exact arithmetic until the last step."""
    values = sorted(histogram, reverse=True)
    cum_rows = list(accumulate(histogram[value] for value in values))
    cum_audience = list(accumulate(histogram[value] * value for value in values))
    middle_values = [
        values[bisect_left(cum_rows, rank)]
        for rank in ((cum_rows[-1] + 1) // 2, cum_rows[-1] // 2 + 1)
    ]
    target_audience = math.ceil(Fraction(portion) * cum_audience[-1])
    cutoff_index = bisect_left(cum_audience, target_audience)
    min_rows = (
        cum_rows[cutoff_index]
        - (cum_audience[cutoff_index] - target_audience) // values[cutoff_index]
    )
    return (
        cum_rows[-1],
        cum_audience[-1],
        sum(middle_values) / 2,
        min_rows,
        values[0] / cum_audience[-1],
    )


def concentration(day: Iterable[pa.RecordBatch], portion: float) -> pa.Table:
    """Compute concentration metrics per slice over the rows with a positive audience.

    ``rows_for_half`` is the minimum number of rows needed to reach ``portion`` of the slice's total audience.
    Batches are processed incrementally; only a row count per distinct audience value is retained.
    """
    histograms = defaultdict(Counter)
    for batch in day:
        positive_rows = pa.table(batch).filter(pc.field("audi_cnt") > 0)
        counts = positive_rows.group_by(
            ["dt", "slice_name", "audi_cnt"], use_threads=False
        ).aggregate([([], "count_all")])
        for row in counts.to_pylist():
            histograms[row["dt"], row["slice_name"]][row["audi_cnt"]] += row[
                "count_all"
            ]
    results = (
        (*key, *_concentration_metrics(histogram, portion))
        for key, histogram in histograms.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(CONCENTRATION.names, result, strict=True)) for result in results]
    )
