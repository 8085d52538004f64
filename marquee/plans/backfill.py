"""Backfill a date range through all chart jobs. Each stage processes the whole range in one Spark plan."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from marquee.functions.labels import ART_HOUSE, DOMESTIC, FILM_KEY
from marquee.operators.dimension import get_earliest_labels, select_labels
from marquee.plans.chart_load import LoadReport, ingest_changed, load_days, merge_landed
from marquee.plans.dimension import recompute_dimension
from marquee.plans.enrichment import enrich
from marquee.schemas import BOOLEAN, STRING, schema_of
from marquee.session import create_local_df
from marquee.sources.responses import RECORD_PATH
from marquee.store.charts import ChartStore
from marquee.store.markers import DIMENSION, ENRICH
from marquee.store.scratch import ScratchSpace


def backfill(
    responses: DataFrame,
    store: ChartStore,
    days: Collection[str],
    seed: DataFrame | None = None,
    record_path: str = RECORD_PATH,
) -> LoadReport:
    """Ingest, merge and enrich ``days``, then update the film dimension.

    Each stage processes only days marked complete upstream, and skips those it has already finished. A failing
    stage raises, so downstream stages do not run. Days that are revised or become incomplete propagate through all
    stages, so every table matches the result of a fresh run over the same responses.
    """
    report = load_days(responses, store, days, record_path=record_path)
    enrich(store.merged.read, store.markers.read(), store, report.complete, seed)
    _update_film_dimension(store)
    return report


def _update_film_dimension(store: ChartStore) -> None:
    progress = store.markers.progress()
    seen = progress.begun(DIMENSION) if store.dated_films.exists() else set()
    pending = progress.done(ENRICH) - (
        seen & progress.up_to_date(DIMENSION, progress.moments(ENRICH))
    )
    retracted = seen - progress.done(ENRICH)
    if pending or retracted:
        with ScratchSpace(store.films.spark) as scratch, store.markers.writing(
            DIMENSION, pending, withheld=retracted
        ):
            current = store.dated_films.read()
            store.dated_films.publish(
                recompute_dimension(
                    current, store.enriched.read, scratch, seen, pending, retracted
                )
            )
            store.films.publish(select_labels(store.dated_films.read()))


def publish_landed(
    store: ChartStore, days: Collection[str], seed: DataFrame | None = None
) -> None:
    """Merge and enrich any of ``days`` ingested since they were last published, and restate the days they affect."""
    merge_landed(store, days)
    enrich(store.merged.read, store.markers.read(), store, days, seed)


def reload_days(
    responses: DataFrame,
    store: ChartStore,
    days: Collection[str],
    seed: DataFrame | None = None,
    record_path: str = RECORD_PATH,
) -> LoadReport:
    """Overwrite the published days that have complete ``responses``, from the raw through the enriched chart.

    Unlike a backfill, this keeps a day's published data if its new responses are incomplete.
    """
    report = ingest_changed(responses, store, days, record_path, only_complete=True)
    publish_landed(store, report.complete, seed)
    return report


def audit_backfill(store: ChartStore, report: LoadReport) -> DataFrame:
    """Return per-stage row counts and the number of new films for each day that had responses."""
    statuses = [(day, True) for day in report.complete] + [
        (day, False) for day in report.incomplete
    ]
    audit_df = create_local_df(
        store.raw.spark, schema_of(dt=STRING, complete=BOOLEAN), statuses
    )
    response_days = report.complete + report.incomplete
    enriched = store.enriched.read(response_days)
    has_missing_label = col(ART_HOUSE.column).isNull() | col(DOMESTIC.column).isNull()
    new_films = get_earliest_labels(enriched).join(
        store.films.read(), FILM_KEY, "left_semi"
    )
    for counts in (
        store.raw.read(response_days).groupBy("dt").agg(count("*").alias("raw_rows")),
        store.merged.read(response_days)
        .groupBy("dt")
        .agg(count("*").alias("merged_rows")),
        enriched.groupBy("dt").agg(
            count("*").alias("enriched_rows"),
            count_if(has_missing_label).alias("unlabelled_rows"),
        ),
        new_films.groupBy(col("first_dt").alias("dt")).agg(
            count("*").alias("new_films")
        ),
    ):
        audit_df = audit_df.join(counts, "dt", "left")
    return audit_df.fillna(0)
