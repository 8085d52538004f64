"""Models fitted to the raw chart."""

from pyspark.sql import DataFrame, SparkSession

from marquee.models.effects import estimate_audience_factors
from marquee.models.forecast import forecast_next_day
from marquee.models.labels import suggest_labels
from marquee.models.linkage import link_film_codes
from marquee.models.shapes import CENTRES_SCHEMA, cluster_shapes
from marquee.sources.tables import read_table
from marquee.store.scratch import new_scratch_path
from marquee.store.snapshots import SnapshotTable

HOLD_OUT_FROM = "20241001"


def film_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each film and each day on the baseline audience."""
    return estimate_audience_factors(read_table(spark, data_dir, "chart_raw"))


def linked_film_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link codes that refer to the same film and return each code with its group and the group's labels."""
    return link_film_codes(read_table(spark, data_dir, "chart_raw"))


def predict_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict label probabilities for every film from its box-office metrics."""
    raw = read_table(spark, data_dir, "chart_raw")
    predictions, _ = suggest_labels(
        raw, new_scratch_path(spark, "models"), HOLD_OUT_FROM
    )
    return predictions


def forecast_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day audience for the holdout period."""
    raw = read_table(spark, data_dir, "chart_raw")
    forecasts, _ = forecast_next_day(
        raw, new_scratch_path(spark, "model"), HOLD_OUT_FROM
    )
    return forecasts


def run_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films into four clusters by the shape of their first-week audience curve."""
    centroids = SnapshotTable(spark, new_scratch_path(spark, "centres"), CENTRES_SCHEMA)
    return cluster_shapes(read_table(spark, data_dir, "chart_raw"), centroids)
