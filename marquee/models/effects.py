"""Decomposition of daily audience into film effects and day effects.

The model is ``ln(audience) = mean + film effect + day effect`` with a ridge penalty. Given the day effects, each
film's optimal effect has a closed form. Substituting it leaves a linear system with one unknown per day, whose
matrix is a sum over films. Spark computes that sum in one pass, so no iteration is needed, and the size of the
system solved on the driver depends only on the number of days, not on the number of films.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, exp, lit, log

from marquee.functions.labels import FILM_KEY
from marquee.operators.film_days import daily_audience
from marquee.operators.skew import broadcast_period_summary
from marquee.schemas import DOUBLE, LONG, STRING, schema_of
from marquee.session import create_local_df
from marquee.store.scratch import keep

_CELLS_SCHEMA = schema_of(row=LONG, column=LONG, value=DOUBLE)
_DAY_EFFECTS_SCHEMA = schema_of(dt=STRING, film_days=LONG, effect=DOUBLE)


def _absorb_film_effects(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield the sparse matrix to subtract from the day equations for a partition's films, right-hand side last."""
    absorbed = np.zeros((len(calendar), len(calendar) + 1))
    for batch in batches:
        day_counts = batch["days"].value_lengths().to_numpy()
        incidence = np.zeros((batch.num_rows, len(calendar) + 1))
        incidence[
            np.repeat(np.arange(batch.num_rows), day_counts),
            np.searchsorted(calendar, batch["days"].flatten()),
        ] = 1
        incidence[:, -1] = batch["total"].to_numpy()
        absorbed += (incidence[:, :-1].T / (day_counts + penalty)) @ incidence
    rows, columns = absorbed.nonzero()
    yield pa.RecordBatch.from_pydict(
        {"row": rows, "column": columns, "value": absorbed[rows, columns]}
    )


def _solve_day_effects(
    observations: DataFrame, penalty: float
) -> tuple[float, list[tuple]]:
    """Return the overall mean and a ``(day key, film count, effect)`` tuple for each day."""
    day_stats = sorted(observations.groupBy("dt").agg(count("*"), F.sum("y")).collect())
    if not day_stats:
        return 0.0, []
    keys, counts, totals = (np.array(column) for column in zip(*day_stats, strict=True))
    mean = float(totals.sum() / counts.sum())
    calendar = keys.astype(np.int32)

    film_stats = observations.groupBy(FILM_KEY).agg(
        collect_list(col("dt").cast("int")).alias("days"),
        F.sum(col("y") - mean).alias("total"),
    )
    partial_sums = film_stats.drop(FILM_KEY).mapInArrow(
        lambda batches: _absorb_film_effects(batches, calendar, penalty), _CELLS_SCHEMA
    )
    cells = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )

    system = np.column_stack([np.diag(counts + penalty), totals - mean * counts])
    system[cells["row"].to_numpy(), cells["column"].to_numpy()] -= cells[
        "value"
    ].to_numpy()
    effects = np.linalg.solve(system[:, :-1], system[:, -1])
    return mean, list(
        zip(keys.tolist(), counts.tolist(), effects.tolist(), strict=True)
    )


def _effects_to_factors(effects: DataFrame, kind: str, key: str) -> DataFrame:
    factor = exp("effect").alias("factor")
    return effects.select(
        lit(kind).alias("kind"), col(key).alias("member"), "film_days", factor
    )


def estimate_audience_factors(raw: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate the ``factor`` by which each film and each day multiplies the typical audience.

    ``penalty`` shrinks the factors of films and days with few observations towards 1.
    """
    spark = raw.sparkSession
    observations = (
        daily_audience(raw)
        .filter(col("audience") > 0)
        .select("dt", FILM_KEY, log("audience").alias("y"))
    )
    observations = keep(observations)
    mean, day_effect_rows = _solve_day_effects(observations, penalty)
    day_effects = create_local_df(spark, _DAY_EFFECTS_SCHEMA, day_effect_rows)
    film_effects = (
        observations.join(broadcast_period_summary(day_effects), "dt")
        .groupBy(FILM_KEY)
        .agg(
            count("*").alias("film_days"),
            (F.sum(col("y") - mean - col("effect")) / (count("*") + penalty)).alias(
                "effect"
            ),
        )
    )
    return _effects_to_factors(film_effects, "film", FILM_KEY).unionByName(
        _effects_to_factors(day_effects, "day", "dt")
    )
