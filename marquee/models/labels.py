"""Label prediction from box-office metrics, for films that are unlabelled in every slice."""

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, lit, log, stddev, when

from marquee.functions.labels import (
    FILM_KEY,
    LABEL_COLUMNS,
    LABELS,
    Label,
    decode_letter,
)
from marquee.functions.timekeys import key_to_date
from marquee.models.evaluation import Evaluation, evaluate
from marquee.operators.film_days import daily_labels
from marquee.session import run_concurrently
from marquee.store.scratch import keep

_FEATURES = (
    "audience",
    "peak",
    "screens",
    "ticket_price",
    "audience_per_screen",
    "re_release",
)
_RE_RELEASE_DAYS = 365
_REGULARISATION = 0.005
# Below this standard deviation a feature is constant apart from rounding error, which standardisation would amplify.
_MIN_SPREAD = 1e-9


def build_film_features(raw: DataFrame, hold_out_from: str) -> DataFrame:
    """Return each film's earliest labels and log-scaled metrics. A metric that is never positive is null.

    Metrics are aggregated per film-day first, so that they do not leak how many slices listed the film.
    """
    film_days = daily_labels(
        raw,
        *(
            log(F.max(column)).alias(column)
            for column in ("audi_cnt", "sales_amt", "scrn_cnt")
        ),
        F.min("open_dt").alias("open_dt"),
    )
    audience = col("audi_cnt")
    sales = col("sales_amt")
    screens = col("scrn_cnt")
    first_day = F.min(key_to_date())
    return film_days.groupBy(FILM_KEY).agg(
        *(decode_letter(F.min(label.claim())).alias(label.column) for label in LABELS),
        (first_day >= key_to_date(lit(hold_out_from))).alias("held_out"),
        avg(audience).alias("audience"),
        F.max(audience).alias("peak"),
        avg(screens).alias("screens"),
        avg(sales - audience).alias("ticket_price"),
        avg(audience - screens).alias("audience_per_screen"),
        (datediff(first_day, F.min("open_dt")) > _RE_RELEASE_DAYS)
        .cast("double")
        .alias("re_release"),
    )


def _fit(training: DataFrame) -> tuple[PipelineModel, float]:
    """Return a fitted model that outputs ``[P(no), P(yes)]`` as ``chances``, and the training set's positive rate."""
    positive_rate, *variance_flags = training.agg(
        avg("target"), *(stddev(name) > _MIN_SPREAD for name in _FEATURES)
    ).first()
    positive_rate = 0.5 if positive_rate is None else positive_rate
    features = [
        name
        for name, has_variance in zip(_FEATURES, variance_flags, strict=True)
        if has_variance
    ]
    if features and 0 < positive_rate < 1:
        imputed = [f"{name}_imputed" for name in features]
        stages = [
            Imputer(inputCols=features, outputCols=imputed),
            VectorAssembler(inputCols=imputed, outputCol="features"),
            LogisticRegression(
                labelCol="target",
                probabilityCol="chances",
                regParam=_REGULARISATION,
                tol=1e-4,
            ),
        ]
    else:
        # With no usable features or only one class, predict the positive rate for every film.
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {1 - positive_rate}D AS no, {positive_rate}D AS yes FROM __THIS__"
            ),
            VectorAssembler(inputCols=["no", "yes"], outputCol="chances"),
        ]
    return Pipeline(stages=stages).fit(training), positive_rate


def score_label(films: DataFrame, label: Label, model_dir: str) -> DataFrame:
    """Score the output of ``build_film_features`` with the label's model in ``model_dir``."""
    scored = PipelineModel.load(f"{model_dir}/{label.column}/model").transform(films)
    probability = vector_to_array(col("chances"))[1]
    return scored.select(
        FILM_KEY,
        lit(label.column).alias("label"),
        col(label.column).alias("known"),
        "held_out",
        probability.alias("probability"),
    ).withColumn(
        "predicted", when(col("probability") >= 0.5, label.yes).otherwise(label.no)
    )


def _train_and_evaluate(
    films: DataFrame, label: Label, model_dir: str
) -> tuple[DataFrame, Evaluation]:
    training = films.filter(~col("held_out") & col(label.column).isNotNull())
    model, positive_rate = _fit(
        training.withColumn("target", (col(label.column) == label.yes).cast("double"))
    )
    model.save(f"{model_dir}/{label.column}/model")

    scored = score_label(films, label, model_dir)
    actual = (col("known") == label.yes).cast("double")
    held_out = scored.filter(col("held_out") & actual.isNotNull())
    error = (col("probability") - actual) ** 2
    baseline_error = (positive_rate - actual) ** 2
    return scored, evaluate(
        held_out, error, baseline_error, f"{model_dir}/{label.column}/evaluation"
    )


def suggest_labels(
    raw: DataFrame, model_dir: str, hold_out_from: str
) -> tuple[DataFrame, dict[str, Evaluation]]:
    """Fit a logistic regression per label, save it in a new ``model_dir``, and score every film with the saved model.

    Films that first chart on or after ``hold_out_from`` are held out of training. The evaluations compare their mean
    squared error (Brier score) with a baseline that always predicts the training set's positive rate.
    """
    films = keep(build_film_features(raw, hold_out_from))
    scored, evaluations = zip(
        *run_concurrently(
            raw.sparkSession,
            lambda label: _train_and_evaluate(films, label, model_dir),
            LABELS,
        )
    )
    return reduce(DataFrame.unionByName, scored), dict(
        zip(LABEL_COLUMNS, evaluations, strict=True)
    )
