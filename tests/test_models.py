"""Tests for the models, using closed-form solutions or their error on held-out data."""

import json
import random
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marquee.models.forecast import (
    build_forecast_cases,
    forecast_next_day,
    score_cases,
    build_upcoming_cases,
)
from marquee.models.labels import suggest_labels
from marquee.models.shapes import CENTRES_SCHEMA, cluster_shapes
from marquee.periods import day_range
from marquee.queries import models
from marquee.queries.common_sql import FILM_DAYS_WITH_AUDIENCE
from marquee.queries.dimensions_sql import DATED_LABELS
from marquee.queries.models import HOLD_OUT_FROM
from marquee.schemas import RAW_CHART
from marquee.sources.tables import read_table
from marquee.store.snapshots import SnapshotTable
from tests.compare import run_sql, assert_matches_sql
from tests.rows import to_multiset, make_chart_row, table, write_parquet_file

POSITIVE_AUDIENCE_DAYS_SQL = (
    f"SELECT * FROM ({FILM_DAYS_WITH_AUDIENCE}) WHERE audience > 0"
)


def generate_film_days(film_id: int, rng: random.Random) -> Iterator[dict]:
    """Yield nine days of synthetic chart rows for one film.

    Art-house films have smaller audiences, domestic tickets cost less, and audiences are larger on weekends.
    """
    multi = rng.choice("YN")
    nation = rng.choice("KF")
    daily_factor = rng.choice([0.5, 0.8, 1.0, 1.5])
    release_date = date(2024, 9, 4) + timedelta(weeks=rng.randrange(8))
    for day_offset in range(9):
        day = release_date + timedelta(days=day_offset)
        base_audience = (
            (2_000 if multi == "Y" else 40_000)
            * daily_factor**day_offset
            * (3 if day.weekday() >= 5 else 1)
        )
        audience = round(base_audience * rng.lognormvariate(0, 0.05))
        sales = rng.choice(
            [None, audience * rng.randint(8, 10 if nation == "K" else 14)]
        )
        for slice_name in ("all", "all", f"multi_{multi}", f"nation_{nation}"):
            yield make_chart_row(
                f"{day:%Y%m%d}",
                slice_name,
                f"{film_id:08d}",
                audience,
                sales_amt=sales,
                open_dt=release_date,
            )
    yield make_chart_row(
        f"{day:%Y%m%d}",
        "all",
        rng.choice([None, "", f"{film_id:08d} "]),
        rng.choice([None, 0, -1]),
    )


@pytest.fixture(scope="module")
def planted_tables(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("planted")
    rng = random.Random(11)
    write_parquet_file(
        output_dir / "chart_raw.parquet",
        RAW_CHART,
        [row for film_id in range(300) for row in generate_film_days(film_id, rng)],
    )
    return str(output_dir)


@pytest.fixture(params=["planted_tables", "larger_tables"])
def learnable_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_effects_match_closed_form_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    observations = run_sql(POSITIVE_AUDIENCE_DAYS_SQL, data_dir)
    design = pd.concat(
        {
            "film": pd.get_dummies(observations["movie_cd"]),
            "day": pd.get_dummies(observations["dt"]),
        },
        axis=1,
    )
    matrix = design.to_numpy(float)
    log_audience = np.log(observations["audience"].to_numpy(float))
    effects = np.linalg.solve(
        matrix.T @ matrix + 5 * np.eye(matrix.shape[1]),
        matrix.T @ (log_audience - log_audience.mean()),
    )

    actual = models.film_and_day_effects(spark, data_dir).collect()
    assert {
        (row.kind, row.member): row.film_days for row in actual
    } == design.sum().to_dict()
    assert {(row.kind, row.member): row.factor for row in actual} == pytest.approx(
        dict(zip(design, np.exp(effects)))
    )


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_every_film_gets_a_probability_for_each_label(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    suggestions = models.predict_missing_labels(spark, data_dir)
    expected_sql = f"""SELECT movie_cd, unnest(['multi_movie_yn', 'rep_nation_cd']) AS label,
        unnest([multi_movie_yn, rep_nation_cd]) AS known, first_dt >= '{HOLD_OUT_FROM}' AS held_out
        FROM ({DATED_LABELS})"""
    assert_matches_sql(
        suggestions.drop("probability", "predicted"), expected_sql, data_dir
    )
    for row in suggestions.collect():
        assert 0 <= row.probability <= 1
        assert (row.predicted in "YK") == (row.probability >= 0.5)


def test_label_model_beats_class_prior_baseline(spark, learnable_tables, tmp_path):
    raw = read_table(spark, learnable_tables, "chart_raw")
    suggestions, evaluations = suggest_labels(raw, str(tmp_path), HOLD_OUT_FROM)
    for label, films in suggestions.dropna().toArrow().to_pandas().groupby("label"):
        y_true = films["known"].isin(["Y", "K"]).astype(float)
        held_out = films["held_out"]
        error = ((films["probability"] - y_true)[held_out] ** 2).mean()
        baseline_error = ((y_true[~held_out].mean() - y_true[held_out]) ** 2).mean()
        assert held_out.sum() >= 100
        assert error <= 0.85 * baseline_error
        assert (
            evaluations[label].error,
            evaluations[label].baseline_error,
        ) == pytest.approx((error, baseline_error))


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    raw = read_table(spark, small_tables, "chart_raw")
    scores = []
    for value in "YN":
        held_out_rows = [
            make_chart_row(HOLD_OUT_FROM, f"multi_{value}", f"new{n}", n)
            for n in range(200)
        ]
        chart = raw.union(table(spark, RAW_CHART, held_out_rows))
        suggestions, _ = suggest_labels(chart, str(tmp_path / value), HOLD_OUT_FROM)
        scores.append(
            {
                (row.movie_cd, row.label): row.probability
                for row in suggestions.collect()
            }
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_films_without_metrics_get_class_prior(spark, tmp_path):
    rows = [
        make_chart_row("20240101", f"multi_{value}", str(n), None)
        for n, value in enumerate("YYYN")
    ]
    suggestions, _ = suggest_labels(
        table(spark, RAW_CHART, rows), str(tmp_path), HOLD_OUT_FROM
    )
    priors = {"multi_movie_yn": 0.75, "rep_nation_cd": 0.5}
    assert [row.probability for row in suggestions.collect()] == pytest.approx(
        [priors[row.label] for row in suggestions.collect()]
    )


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_every_held_out_case_gets_a_forecast(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecasts = models.forecast_audience(spark, data_dir)
    expected_sql = f"""SELECT today.dt, today.movie_cd, past.audience AS previous_audience, today.audience
        FROM ({POSITIVE_AUDIENCE_DAYS_SQL}) AS today JOIN ({POSITIVE_AUDIENCE_DAYS_SQL}) AS past
            ON past.movie_cd = today.movie_cd AND past.on_day = today.on_day - 1 WHERE today.dt >= '{HOLD_OUT_FROM}'"""
    assert_matches_sql(forecasts.drop("forecast"), expected_sql, data_dir)
    assert all(0 <= row.forecast < float("inf") for row in forecasts.collect())


def test_forecasts_beat_naive_baseline_without_lookahead(
    spark, learnable_tables, tmp_path
):
    raw = read_table(spark, learnable_tables, "chart_raw")
    forecasts, evaluation = forecast_next_day(raw, str(tmp_path), HOLD_OUT_FROM)
    log_values = np.log1p(forecasts.drop("dt", "movie_cd").toArrow().to_pandas())
    error, baseline_error = (
        (log_values[column] - log_values["audience"]).abs().mean()
        for column in ("forecast", "previous_audience")
    )
    assert error <= 0.8 * baseline_error
    saved_metrics = json.loads(
        "".join(file.read_text() for file in (tmp_path / "evaluation").glob("*.json"))
    )
    assert (
        saved_metrics
        == vars(evaluation)
        == pytest.approx(
            {"cases": len(log_values), "error": error, "baseline_error": baseline_error}
        )
    )

    day = "20241018"
    perturbed = raw.withColumn(
        "audi_cnt", col("audi_cnt") * when(col("dt") >= day, 9).otherwise(1)
    )
    rescored = score_cases(
        build_forecast_cases(perturbed).where(col("dt") == day), str(tmp_path)
    )
    expected = dict(
        forecasts.where(col("dt") == day).select("movie_cd", "forecast").collect()
    )
    assert expected and dict(
        rescored.select("movie_cd", "forecast").collect()
    ) == pytest.approx(expected)

    upcoming = score_cases(
        build_upcoming_cases(raw.where(col("dt") < day), day), str(tmp_path)
    )
    upcoming_by_film = dict(upcoming.select("movie_cd", "forecast").collect())
    assert {film: upcoming_by_film[film] for film in expected} == pytest.approx(
        expected
    )


def test_forecast_falls_back_to_previous_day_without_training_data(spark, tmp_path):
    raw = table(
        spark,
        RAW_CHART,
        [
            make_chart_row("20241101", "all", "A", 40),
            make_chart_row("20241102", "all", "A", 7),
        ],
    )
    forecasts, _ = forecast_next_day(raw, str(tmp_path), HOLD_OUT_FROM)
    assert [row.forecast for row in forecasts.collect()] == pytest.approx([40])


def test_clusters_are_compact_and_films_are_assigned_to_nearest_centroid(
    spark, learnable_tables, tmp_path
):
    weeks = run_sql(
        f"""SELECT movie_cd, min(dt) AS first_dt, sum(audience)::BIGINT AS week_audience,
            list(audience ORDER BY dt) AS week
        FROM (SELECT * FROM ({POSITIVE_AUDIENCE_DAYS_SQL}) QUALIFY on_day < min(on_day) OVER (PARTITION BY movie_cd) + 7)
        GROUP BY movie_cd HAVING count(*) = 7""",
        learnable_tables,
    )
    centroid_table = SnapshotTable(spark, str(tmp_path), CENTRES_SCHEMA)
    assignments = (
        cluster_shapes(read_table(spark, learnable_tables, "chart_raw"), centroid_table)
        .toArrow()
        .to_pandas()
    )
    films = assignments.merge(weeks, validate="one_to_one")
    assert len(films) == len(assignments) == len(weeks)

    shapes = np.stack(films["week"]) / films[["week_audience"]].to_numpy()
    clusters = films["cluster"].to_numpy()
    centroids = np.stack(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        [row.centre for row in centroid_table.read().orderBy("cluster").collect()],
        centroids,
    )
    assert np.allclose(films["distance"], distances[np.arange(len(films)), clusters])
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert films["distance"].sum() <= 0.65 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_shapes_than_clusters_and_skips_incomplete_weeks(
    spark, tmp_path
):
    week = day_range("20240226", "20240304")
    rows = [
        make_chart_row(day, "all", code, 5)
        for day in week
        for code in ("A", "A", "B", None)
    ]
    rows += [
        make_chart_row(day, "all", "C", 0 if day == week[3] else 5) for day in week
    ]
    assignments = cluster_shapes(
        table(spark, RAW_CHART, rows),
        SnapshotTable(spark, str(tmp_path), CENTRES_SCHEMA),
    )
    assert to_multiset(assignments) == {
        ("A", week[0], 35, 0, 0.0): 1,
        ("B", week[0], 35, 0, 0.0): 1,
    }
