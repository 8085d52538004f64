"""Explicit schemas for the inputs and stored tables.

Schema inference is avoided because it costs a pass over the files, reads ``dt=20240101`` as a number, strips the
zero padding from ``month=03`` and loses the type of an all-null column.
"""

from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def scalar_columns(schema: StructType) -> list[str]:
    """Return the names of the atomic, non-variant columns, which Spark can always hash."""
    atomic_fields = [
        field for field in schema if isinstance(field.dataType, AtomicType)
    ]
    return [
        field.name
        for field in atomic_fields
        if not isinstance(field.dataType, VariantType)
    ]


RESPONSES = schema_of(
    response_id=LONG,
    request_id=LONG,
    dt=STRING,
    url_param=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
REJECTED_RESPONSES = schema_of(RESPONSES, reason=STRING)

RAW_CHART = schema_of(
    dt=STRING,
    slice_name=STRING,
    movie_cd=STRING,
    movie_nm=STRING,
    open_dt=DATE,
    rnum=INT,
    chart_rank=INT,
    rank_inten=INT,
    sales_share=DOUBLE,
    audi_cnt=LONG,
    sales_amt=LONG,
    scrn_cnt=INT,
    multi_movie_yn=STRING,
    rep_nation_cd=STRING,
)
LANDED_CHART = schema_of(
    RAW_CHART, request_id=LONG, response_id=LONG, extra_members=MapType(STRING, STRING)
)
MERGED_CHART = schema_of(
    dt=STRING,
    movie_cd=STRING,
    movie_nm=STRING,
    open_dt=DATE,
    audi_cnt=LONG,
    sales_amt=LONG,
    scrn_cnt=INT,
    multi_movie_yn=STRING,
    rep_nation_cd=STRING,
    rnum=INT,
    chart_rank=INT,
)

FILM_LABELS = schema_of(movie_cd=STRING, multi_movie_yn=STRING, rep_nation_cd=STRING)
DATED_LABELS = schema_of(
    movie_cd=STRING,
    first_dt=STRING,
    multi_movie_yn=STRING,
    multi_since=STRING,
    rep_nation_cd=STRING,
    nation_since=STRING,
)
MARKERS = schema_of(dataset=STRING, dt=STRING, done_at=TIMESTAMP)

DUMP_LINES = schema_of(file_name=STRING, dump_hour=TIMESTAMP, raw_line=STRING)
PAGE_VIEWS = schema_of(
    dt=STRING, dump_hour=TIMESTAMP, site=STRING, title=STRING, views=LONG, bytes=LONG
)

DELIVERIES = schema_of(
    file_id=LONG,
    interval_start=TIMESTAMP,
    file_name=STRING,
    arrived_at=TIMESTAMP,
    csv_text=STRING,
)
HOURLY_RECORDS = schema_of(
    file_id=LONG, interval_start=TIMESTAMP, id=LONG, name=STRING, value=LONG
)

TASK_RUNS = schema_of(
    attempt_id=LONG,
    workflow=STRING,
    step_name=STRING,
    team=STRING,
    cadence=STRING,
    logical_ts=TIMESTAMP,
    try_number=INT,
    outcome=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)
WEBHOOK_RESPONSES = schema_of(
    post_id=LONG,
    workflow=STRING,
    step_name=STRING,
    message_hour=TIMESTAMP,
    posted_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
