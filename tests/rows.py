"""Building small inputs and reading small results. All content is made up for the tests."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.functions.slices import SLICES

_SLICES_BY_NAME = {chart_slice.name: chart_slice for chart_slice in SLICES}
_id_counter = count(1)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the given schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet_file(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` (all by default) into a Counter of row tuples."""
    return Counter(
        tuple(row.values())
        for row in df.select(*(columns or ["*"])).toArrow().to_pylist()
    )


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet files recursively. Spark uses new file names on every write, so equal sets mean no rewrite."""
    return set(Path(directory).rglob("*.parquet"))


def make_chart_row(
    dt: str, slice_name: str, movie_cd: str | None, audi_cnt: int | None, **overrides
) -> dict:
    """Build a raw chart row with the labels implied by its slice."""
    fields = {
        "dt": dt,
        "slice_name": slice_name,
        "movie_cd": movie_cd,
        "audi_cnt": audi_cnt,
    }
    return {**fields, **_SLICES_BY_NAME[slice_name].labels, **overrides}


def make_response_body(records: Sequence[dict]) -> str:
    """Serialize records as a valid JSON response body."""
    return json.dumps({"result": {"rows": list(records)}})


def make_response(
    dt: str,
    slice_name: str,
    body: str | None,
    minute: int = 0,
    page: int = 0,
    **overrides,
) -> dict:
    """Build the response row for one request attempt for a given day, slice and page."""
    return {
        "response_id": next(_id_counter),
        "request_id": (int(dt) * 10 + list(_SLICES_BY_NAME).index(slice_name)) * 100
        + page,
        "dt": dt,
        "url_param": _SLICES_BY_NAME[slice_name].url_param,
        "fetched_at": at(f"2025-01-02 10:{minute:02d}"),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_complete_responses(
    chart_rows: Sequence[dict], days: Iterable[str] = (), minute: int = 0
) -> list[dict]:
    """Build valid responses for all five slices of each day in ``chart_rows`` or ``days``, even if it has no rows."""
    return [
        make_response(
            day,
            slice_name,
            make_response_body(_make_feed_records(chart_rows, day, slice_name)),
            minute,
        )
        for day in sorted({*days, *(row["dt"] for row in chart_rows)})
        for slice_name in _SLICES_BY_NAME
    ]


def _make_feed_records(
    chart_rows: Sequence[dict], day: str, slice_name: str
) -> list[dict]:
    matching_rows = (
        row for row in chart_rows if (row["dt"], row["slice_name"]) == (day, slice_name)
    )
    return [
        {"movieCd": row["movie_cd"], "audiCnt": str(row["audi_cnt"])}
        for row in matching_rows
    ]


def make_marker(
    dt: str, done_at: str = "2025-01-02 10:30", dataset: str = "merge"
) -> dict:
    """Build a completion marker row."""
    return {"dataset": dataset, "dt": dt, "done_at": at(done_at)}


def make_delivery(
    hour: str, file_name: str, csv_body: str | None, minute: int = 0, **overrides
) -> dict:
    """Build a CSV file delivery row. If ``csv_body`` is None, the file is empty and has no header."""
    return {
        "file_id": next(_id_counter),
        "interval_start": at(hour),
        "file_name": file_name,
        "arrived_at": at(f"2025-04-01 00:{minute:02d}"),
        "csv_text": "" if csv_body is None else f"id,name,value\n{csv_body}",
        **overrides,
    }


def make_dump_line(hour: str, raw_line: str, file_name: str = "views.txt") -> dict:
    """Build a row for one line of a page-view dump."""
    return {"file_name": file_name, "dump_hour": at(hour), "raw_line": raw_line}


def make_step_attempt(
    workflow: str,
    step_name: str,
    logical_ts: str,
    outcome: str | None = "success",
    **overrides,
) -> dict:
    """Build a row for one workflow step attempt."""
    fields = {
        "workflow": workflow,
        "step_name": step_name,
        "logical_ts": at(logical_ts),
        "outcome": outcome,
    }
    return {
        "attempt_id": next(_id_counter),
        "cadence": "hourly",
        "try_number": 1,
        **fields,
        **overrides,
    }


def make_webhook_attempt(
    workflow: str,
    step_name: str,
    hour: str,
    minute: int,
    http_status: int | None,
    **overrides,
) -> dict:
    """Build the webhook response row for one attempt to post a step's message for a given hour."""
    fields = {
        "workflow": workflow,
        "step_name": step_name,
        "message_hour": at(hour),
        "http_status": http_status,
    }
    return {
        "post_id": next(_id_counter),
        "posted_at": at(f"2025-04-01 00:{minute:02d}"),
        **fields,
        **overrides,
    }


# Two days with a three-way and a two-way tie, a film missing from the unfiltered slice (E), late-arriving labels
# (B, C), a label that changes (C), a film that is never labelled (D) and a film that first appears on day two (G).
FIRST_DAY, SECOND_DAY = BOTH_DAYS = ["20240101", "20240102"]
TWO_DAYS = [
    make_chart_row(FIRST_DAY, "all", "A", 1000),
    make_chart_row(FIRST_DAY, "all", "B", 70),
    make_chart_row(FIRST_DAY, "all", "C", 70),
    make_chart_row(FIRST_DAY, "all", "D", 70),
    make_chart_row(FIRST_DAY, "multi_Y", "B", 70),
    make_chart_row(FIRST_DAY, "multi_N", "A", 1000),
    make_chart_row(FIRST_DAY, "nation_K", "A", 1000),
    make_chart_row(FIRST_DAY, "nation_F", "C", 70),
    make_chart_row(FIRST_DAY, "nation_F", "E", 9),
    make_chart_row(SECOND_DAY, "all", "A", 500),
    make_chart_row(SECOND_DAY, "all", "B", 500),
    make_chart_row(SECOND_DAY, "multi_Y", "G", 5),
    make_chart_row(SECOND_DAY, "multi_N", "C", 20),
    make_chart_row(SECOND_DAY, "nation_K", "B", 500),
    make_chart_row(SECOND_DAY, "nation_K", "C", 20),
]
CHART_COLUMNS = ("dt", "movie_cd", "chart_rank", "multi_movie_yn", "rep_nation_cd")
_FIRST_DAY_MERGED = [
    (FIRST_DAY, "A", 1, "N", "K"),
    (FIRST_DAY, "B", 3, "Y", None),
    (FIRST_DAY, "C", 3, None, "F"),
    (FIRST_DAY, "D", 3, None, None),
    (FIRST_DAY, "E", 5, None, "F"),
]
_SECOND_DAY_UNCHANGED = [
    (SECOND_DAY, "C", 3, "N", "K"),
    (SECOND_DAY, "G", 4, "Y", None),
]
TWO_DAYS_MERGED = Counter(
    [
        *_FIRST_DAY_MERGED,
        (SECOND_DAY, "A", 1, None, None),
        (SECOND_DAY, "B", 1, None, "K"),
        *_SECOND_DAY_UNCHANGED,
    ]
)
TWO_DAYS_ENRICHED = Counter(
    [
        *_FIRST_DAY_MERGED,
        (SECOND_DAY, "A", 1, "N", "K"),
        (SECOND_DAY, "B", 1, "Y", "K"),
        *_SECOND_DAY_UNCHANGED,
    ]
)
TWO_DAYS_DIMENSION = Counter(
    [
        ("A", "N", "K"),
        ("B", "Y", "K"),
        ("C", "N", "F"),
        ("D", None, None),
        ("E", None, "F"),
        ("G", "Y", None),
    ]
)
