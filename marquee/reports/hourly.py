"""Reports on the hourly CSV deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    inline,
    lit,
    struct,
    substring,
    try_divide,
    when,
)

from marquee.functions.parsing import matches_fully
from marquee.functions.timekeys import hour_key
from marquee.sources.csv_files import (
    CSV_COLUMNS,
    INTEGER_PATTERN,
    split_records,
    overflow_safe_sum,
)

# Ordered from narrowest to widest; a column takes the widest type among its values.
_TYPES = ("empty", "bigint", "double", "string")
# Length of the hour key prefix that identifies a period at each grain.
_GRAINS = {"day": 8, "month": 6}


def _infer_column_type(column: str) -> Column:
    text = col(column)
    type_index = (
        when(text.isNull(), _TYPES.index("empty"))
        .when(matches_fully(text, INTEGER_PATTERN), _TYPES.index("bigint"))
        .when(
            matches_fully(text, INTEGER_PATTERN + r"\.[0-9]+"), _TYPES.index("double")
        )
        .otherwise(_TYPES.index("string"))
    )
    return get(lit(list(_TYPES)), F.max(type_index))


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's accepted and rejected record counts and the inferred type of each column."""
    return (
        split_records(deliveries.select("file_id", "csv_text"))
        .groupBy("file_id")
        .agg(
            count_if("accepted").alias("records"),
            count_if(~col("accepted")).alias("rejected"),
            *(
                _infer_column_type(column).alias(f"{column}_type")
                for column in CSV_COLUMNS
            ),
        )
    )


def roll_up(records: DataFrame) -> DataFrame:
    """Aggregate by Seoul day and month, per name and across all names. Only hourly subtotals are exploded."""
    hourly_subtotals = records.groupBy("interval_start", "name").agg(
        count("*").alias("records"),
        count("value").alias("values"),
        overflow_safe_sum("value").alias("total"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    period_structs = [
        struct(
            lit(grain).alias("grain"),
            substring("hour_key", 1, prefix_length).alias("period_key"),
        )
        for grain, prefix_length in _GRAINS.items()
    ]
    period_columns = ("grain", "period_key")
    return (
        hourly_subtotals.withColumn("hour_key", hour_key("interval_start"))
        .select("*", inline(array(*period_structs)))
        .groupingSets(
            [(*period_columns, "name"), period_columns], *period_columns, "name"
        )
        .agg(
            (grouping("name") == 1).alias("all_names"),
            F.sum("records").alias("records"),
            count_distinct("interval_start").alias("hours"),
            F.sum("total").cast("long").alias("total"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            try_divide(F.sum("total").cast("double"), F.sum("values")).alias("mean"),
        )
        .select(
            *period_columns,
            "all_names",
            "name",
            "records",
            "hours",
            "total",
            "lowest",
            "highest",
            "mean",
        )
    )
