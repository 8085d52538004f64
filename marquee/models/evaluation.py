"""Model evaluation on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from marquee.session import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Mean errors of a model and a naive baseline on held-out cases. Both are None if there are no cases."""

    cases: int
    error: float | None
    baseline_error: float | None


def evaluate(
    held_out: DataFrame, error: Column, baseline_error: Column, output_dir: str
) -> Evaluation:
    """Average both errors, log them, and save them as JSON in ``output_dir``."""
    metrics_df = held_out.agg(
        count("*").alias("cases"),
        avg(error).alias("error"),
        avg(baseline_error).alias("baseline_error"),
    )
    metrics = metrics_df.first()
    create_local_df(held_out.sparkSession, metrics_df.schema, [metrics]).write.json(
        output_dir
    )
    evaluation = Evaluation(*metrics)
    log.info("%s: %s", output_dir, evaluation)
    return evaluation
