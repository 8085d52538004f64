"""One-day-ahead audience forecasts for each film.

The model predicts the day-over-day change in log audience, which is mostly weekly seasonality. Longer lags
also help, because they show whether the previous day was an outlier.
"""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
)

from marquee.functions.labels import FILM_KEY
from marquee.functions.timekeys import day_number
from marquee.models.evaluation import Evaluation, evaluate
from marquee.operators.film_days import daily_audience
from marquee.periods import day_range, in_periods, parse_day
from marquee.store.scratch import keep

_LAG_DAYS = (2, 3, 4)
_REGULARISATION = 1e-4


def _get_positive_audiences(raw: DataFrame) -> DataFrame:
    return daily_audience(raw).filter(col("audience") > 0)


def build_forecast_cases(raw: DataFrame) -> DataFrame:
    """Return film-days with an audience on both that day and the day before. ``inputs`` uses earlier days only."""
    return _with_lag_inputs(_get_positive_audiences(raw))


def build_upcoming_cases(raw: DataFrame, day: str) -> DataFrame:
    """Build a case for ``day``, with a null audience, for each film that had an audience on the previous day."""
    lookback_days = day_range(f"{parse_day(day) - timedelta(days=max(_LAG_DAYS))}", day)
    history = _get_positive_audiences(raw.filter(in_periods(lookback_days)))
    upcoming = history.filter(col("dt") == lookback_days[-1]).select(
        lit(day).alias("dt"), FILM_KEY
    )
    return _with_lag_inputs(
        history.unionByName(upcoming, allowMissingColumns=True)
    ).filter(col("dt") == day)


def _with_lag_inputs(audiences: DataFrame) -> DataFrame:
    film_window = Window.partitionBy(FILM_KEY).orderBy("day")
    lag_columns = {
        f"back_{n}": F.max("audience").over(film_window.rangeBetween(-n, -n))
        for n in (1, *_LAG_DAYS)
    }
    lagged = audiences.withColumn("day", day_number()).withColumns(lag_columns)

    weekday_flags = [pmod("day", lit(7)) == weekday for weekday in range(7)]
    inputs = list(weekday_flags)
    for n in _LAG_DAYS:
        log_diff = log1p(f"back_{n}") - log1p("back_1")
        # A difference's effect depends on the weekdays it spans, so each non-null one gets its own weekday terms.
        inputs += [
            coalesce(log_diff, lit(0.0)),
            *(flag & log_diff.isNotNull() for flag in weekday_flags),
        ]
    return lagged.filter(col("back_1").isNotNull()).select(
        "dt",
        FILM_KEY,
        col("back_1").alias("previous_audience"),
        "audience",
        array(*(value.cast("double") for value in inputs)).alias("inputs"),
    )


def _with_features(cases: DataFrame) -> DataFrame:
    return cases.withColumn("features", array_to_vector(col("inputs")))


def _select_forecasts(predictions: DataFrame) -> DataFrame:
    forecast = greatest(expm1(log1p("previous_audience") + col("prediction")), lit(0.0))
    return predictions.select(
        "dt", FILM_KEY, "previous_audience", "audience", forecast.alias("forecast")
    )


def score_cases(cases: DataFrame, model_dir: str) -> DataFrame:
    """Score the output of ``build_forecast_cases`` or ``build_upcoming_cases`` with the model in ``model_dir``."""
    return _select_forecasts(
        LinearRegressionModel.load(f"{model_dir}/model").transform(
            _with_features(cases)
        )
    )


def forecast_next_day(
    raw: DataFrame, model_dir: str, hold_out_from: str
) -> tuple[DataFrame, Evaluation]:
    """Train on the days before ``hold_out_from``, save the model, and forecast the remaining days with the saved model.

    The evaluation compares the mean absolute log error with a naive baseline that repeats the previous day. If the
    training set is empty or its target is constant, the baseline is used as the forecast and no model is saved.
    """
    cases = keep(build_forecast_cases(raw))
    log_change = log1p("audience") - log1p("previous_audience")
    training = cases.filter(col("dt") < hold_out_from)
    held_out = cases.filter(col("dt") >= hold_out_from)
    if training.select(F.min(log_change) < F.max(log_change)).first()[0]:
        regression = LinearRegression(
            labelCol="change", solver="normal", regParam=_REGULARISATION
        )
        model = regression.fit(
            _with_features(training).withColumn("change", log_change)
        )
        model.save(f"{model_dir}/model")
        forecasts = score_cases(held_out, model_dir)
    else:
        forecasts = _select_forecasts(held_out.withColumn("prediction", lit(0.0)))
    error = F.abs(log1p("forecast") - log1p("audience"))
    return forecasts, evaluate(
        forecasts, error, F.abs(log_change), f"{model_dir}/evaluation"
    )
