"""Validate chart feed responses, parse their records and check daily completeness."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    from_json,
    get,
    lit,
    map_filter,
    row_number,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from marquee.functions.parsing import parse_as
from marquee.functions.slices import SLICES
from marquee.operators.merge import tag_slice
from marquee.operators.ranking import get_latest_per_group
from marquee.schemas import BOOLEAN, LANDED_CHART, RAW_CHART, STRING

RECORD_PATH = "result.rows"

# Maps each chart column to its source JSON field.
FIELD_MAPPING = {
    "rnum": "rnum",
    "chart_rank": "rank",
    "rank_inten": "rankInten",
    "movie_cd": "movieCd",
    "movie_nm": "movieNm",
    "open_dt": "openDt",
    "sales_amt": "salesAmt",
    "sales_share": "salesShare",
    "audi_cnt": "audiCnt",
    "scrn_cnt": "scrnCnt",
}
# Reasons for rejecting a response, in the order they are checked.
REJECTION_REASONS = ("no_answer", "http_error", "no_body", "invalid_json", "no_records")

_RECENCY_COLUMNS = ("fetched_at", "response_id")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_body"
_SENTINEL_JSON = f'{{"{_SENTINEL_FIELD}":true}}'


def _parse_body(schema: DataType) -> Column:
    """Parse the body as the first element of a two-element JSON array.

    Spark stops reading after the first complete value, and may return partial results for malformed JSON. A sentinel
    document is therefore appended: the body is valid JSON only if the parser reaches the sentinel.
    """
    return from_json(
        concat(lit("["), "body", lit(f",{_SENTINEL_JSON}]")),
        ArrayType(schema),
        _STRICT_JSON,
    )


def _envelope_schema(path: list[str]) -> StructType:
    schema = ArrayType(MapType(STRING, STRING))
    for field in reversed(path):
        schema = StructType().add(field, schema)
    return schema.add(_SENTINEL_FIELD, BOOLEAN)


def validate_responses(
    responses: DataFrame, record_path: str = RECORD_PATH
) -> DataFrame:
    """Add parsed ``records`` to usable responses and a rejection ``reason`` to the rest.

    A response is usable if its status is 200 and its body is valid JSON with an array at ``record_path``.
    """
    path = record_path.split(".")
    parsed = col("_parsed")
    status = col("http_status")
    records = reduce(getitem, path, get(parsed, 0))
    usable = (
        (status == 200)
        & (size(parsed) == 2)
        & get(parsed, 1)[_SENTINEL_FIELD]
        & records.isNotNull()
    )
    reason = (
        when(usable, None)
        .when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(col("body").isNull(), "no_body")
        .when(F.slice(_parse_body(STRING), 2, 2) == lit([_SENTINEL_JSON]), "no_records")
        .otherwise("invalid_json")
    )
    # Wrapping in explode() parses the body only once; as a plain column it would be reparsed by every filter.
    parsed_df = responses.withColumn(
        "_parsed", explode(array(_parse_body(_envelope_schema(path))))
    )
    return parsed_df.withColumns(
        {"records": when(usable, records), "reason": reason}
    ).drop("_parsed")


def is_usable() -> Column:
    """Check whether a response passed validation and can be ingested."""
    return col("reason").isNull()


def clear_parsed_bodies(screened: DataFrame) -> DataFrame:
    """Set ``body`` to null where records have been extracted, since keeping both would double the cache size."""
    return screened.withColumn("body", when(~is_usable(), col("body")))


def latest_usable_responses(screened: DataFrame) -> DataFrame:
    """Return the latest usable response for each request. A later failure does not supersede it."""
    usable = screened.filter(is_usable()).select(
        "request_id", "response_id", "dt", "url_param", "fetched_at", "records"
    )
    return get_latest_per_group(usable, ["request_id"], *_RECENCY_COLUMNS)


def without_superseded_records(screened: DataFrame) -> DataFrame:
    """Set ``records`` to null for all but the latest usable response to each request."""
    window = Window.partitionBy("request_id").orderBy(
        is_usable().desc(), *map(desc, _RECENCY_COLUMNS)
    )
    return screened.withColumn(
        "records", when(row_number().over(window) == 1, col("records"))
    )


def parse_records(responses: DataFrame) -> DataFrame:
    """Explode records into typed rows with their response's identifiers. Unmapped fields go to ``extra_members``."""
    record = col("record")
    id_cols = ["request_id", "response_id", "dt", "url_param"]
    typed_cols = [
        parse_as(record[field], RAW_CHART[column].dataType).alias(column)
        for column, field in FIELD_MAPPING.items()
    ]
    unmapped_fields = map_filter(
        record, lambda field, _: ~field.isin(*FIELD_MAPPING.values())
    )
    # map_filter has no codegen and costs as much as all the casts combined, so skip it when every field is mapped.
    all_mapped = size(record) == sum(
        record[field].isNotNull().cast("int") for field in FIELD_MAPPING.values()
    )
    extra_fields = when(
        all_mapped, create_map().cast(MapType(STRING, STRING))
    ).otherwise(unmapped_fields)
    exploded = responses.select(*id_cols, explode("records").alias("record"))
    return exploded.select(*id_cols, *typed_cols, extra_fields.alias("extra_members"))


def to_landed_chart(responses: DataFrame) -> DataFrame:
    """Convert the selected responses to raw chart rows tagged with day and slice."""
    return tag_slice(parse_records(responses)).select(LANDED_CHART.names)


def request_outcomes(screened: DataFrame) -> DataFrame:
    """Return the time of the first usable response and the number of failed attempts for each request."""
    return screened.groupBy("dt", "url_param", "request_id").agg(
        F.min(when(is_usable(), col("fetched_at"))).alias("answered_at"),
        count("reason").alias("failed_tries"),
    )


def combined_outcomes(outcomes: DataFrame) -> DataFrame:
    """Merge the ``request_outcomes`` of several response batches into one row per request."""
    return outcomes.groupBy("dt", "url_param", "request_id").agg(
        F.min("answered_at").alias("answered_at"),
        F.sum("failed_tries").alias("failed_tries"),
    )


def day_readiness(requests: DataFrame) -> DataFrame:
    """Aggregate request outcomes into a readiness summary for each day.

    ``ready_at`` is set once all five slices have been requested and every request has a usable response.
    """
    daily_stats = requests.groupBy("dt").agg(
        size(collect_set("url_param")).alias("slices"),
        count("*").alias("requests"),
        count_if(col("answered_at").isNull()).alias("open_requests"),
        F.sum("failed_tries").alias("failed_tries"),
        F.max("answered_at").alias("ready_at"),
    )
    is_complete = (col("slices") == len(SLICES)) & (col("open_requests") == 0)
    return daily_stats.withColumn("ready_at", when(is_complete, col("ready_at")))


def _fingerprint_aggregates() -> list[Column]:
    return [
        count("*").alias("responses"),
        bit_xor(xxhash64("response_id")).alias("hash"),
    ]


def _format_fingerprint(response_count: Column, xor_hash: Column) -> Column:
    return concat_ws("-", response_count, F.hex(xor_hash)).alias("fingerprint")


def compute_daily_fingerprints(responses: DataFrame) -> DataFrame:
    """Compute a daily ``fingerprint`` that changes when any response is added, however old. Does not read ``body``."""
    return (
        responses.groupBy("dt")
        .agg(*_fingerprint_aggregates())
        .select("dt", _format_fingerprint(col("responses"), col("hash")))
    )


def compute_daily_completeness(screened: DataFrame) -> DataFrame:
    """Return a ``complete`` (ready to publish) flag and a ``fingerprint`` for each day that has a response."""
    has_usable_response = bool_or(is_usable()).alias("answered")
    requests = screened.groupBy("dt", "url_param", "request_id").agg(
        has_usable_response, *_fingerprint_aggregates()
    )
    is_complete = (size(collect_set("url_param")) == len(SLICES)) & bool_and("answered")
    return requests.groupBy("dt").agg(
        is_complete.alias("complete"),
        _format_fingerprint(F.sum("responses"), bit_xor("hash")),
    )
