"""Aggregate the chart to one row per film and day.

Most reports start here. Rows are partially aggregated before the shuffle, and the result has one row per day even
for the catch-all film code, so windows and joins by film are bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marquee.functions.labels import FILM_KEY, LABELS


def filter_with_film_code(chart: DataFrame) -> DataFrame:
    """Keep rows with a non-null film code. Codes are compared exactly, so empty or padded codes are distinct keys."""
    return chart.filter(col(FILM_KEY).isNotNull())


def film_days(chart: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per film and day."""
    return filter_with_film_code(chart).groupBy("dt", FILM_KEY).agg(*aggregates)


def daily_audience(chart: DataFrame, *aggregates: Column) -> DataFrame:
    """Return film-days with a non-null ``audience``. Uses max rather than sum because slices repeat the count."""
    daily_df = film_days(chart, F.max("audi_cnt").alias("audience"), *aggregates)
    return daily_df.filter(col("audience").isNotNull())


def daily_labels(chart: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the minimum non-null value of each label per film and day."""
    return film_days(chart, *aggregates, *(label.smallest() for label in LABELS))
