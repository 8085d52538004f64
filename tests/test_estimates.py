"""Tests that the approximate reports stay within their error bounds, compared with exact results."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from marquee.queries import estimates
from marquee.queries.common_sql import FILM_DAYS_WITH_AUDIENCE, PAGE_VIEWS
from marquee.schemas import DUMP_LINES, RAW_CHART
from tests.compare import run_sql
from tests.rows import make_dump_line, make_chart_row, write_parquet_file


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    """Write skewed tables: one group's cardinality exceeds every sketch's capacity, and one value fills a third of the rows."""
    output_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(5)
    num_rows = 60_000
    films = [
        make_chart_row(
            "20240101", "all", str(n), 500 if n % 3 == 0 else rng.randrange(-9, 9000)
        )
        for n in range(num_rows)
    ]
    titles = [
        "hot" if n % 3 == 0 else f"warm{n % 40}" if n % 13 == 0 else f"cold{n}"
        for n in range(num_rows)
    ]
    write_parquet_file(output_dir / "chart_raw.parquet", RAW_CHART, films)
    write_parquet_file(
        output_dir / "wiki_lines.parquet",
        DUMP_LINES,
        [make_dump_line("2024-03-01", f"qaa {t} 1 1") for t in titles],
    )
    return str(output_dir)


@pytest.fixture(params=["odd_tables", "crowded_tables", "larger_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def join_with_expected(actual, expected: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Join the actual and expected results, asserting that their keys match one-to-one."""
    joined = (
        actual.toArrow()
        .to_pandas()
        .merge(expected, on=keys, how="outer", validate="one_to_one", indicator=True)
    )
    assert len(joined) and (joined["_merge"] == "both").all()
    return joined


def is_close(estimate: pd.Series, expected: pd.Series) -> bool:
    return ((estimate - expected).abs() <= np.maximum(0.05 * expected, 2)).all()


def test_distinct_films(spark, data_dir):
    expected = run_sql(
        """SELECT slice_name, period_key, count(DISTINCT dt) AS days, count(DISTINCT movie_cd) AS true_films
        FROM (SELECT *, unnest([left(dt, 6), 'all']) AS period_key FROM chart_raw WHERE movie_cd IS NOT NULL)
        GROUP BY ALL""",
        data_dir,
    )
    joined = join_with_expected(
        estimates.approx_distinct_films(spark, data_dir),
        expected,
        ["slice_name", "period_key", "days"],
    )
    assert is_close(joined["films"], joined["true_films"])


def test_distinct_pages(spark, data_dir):
    expected = run_sql(
        f"""WITH pages AS (SELECT *, dump_hour::DATE AS on_day FROM ({PAGE_VIEWS}))
        SELECT dt, site, sum(views)::BIGINT AS views, count(DISTINCT title) AS true_pages, (
            SELECT count(DISTINCT title) FROM pages AS past
            WHERE past.site = pages.site AND pages.on_day - past.on_day BETWEEN 0 AND 6) AS true_week
        FROM pages GROUP BY dt, site, on_day""",
        data_dir,
    )
    joined = join_with_expected(
        estimates.wiki_approx_distinct_pages(spark, data_dir),
        expected,
        ["dt", "site", "views"],
    )
    assert is_close(joined["pages"], joined["true_pages"])
    assert is_close(joined["pages_7_days"], joined["true_week"])


def test_quantiles(spark, data_dir):
    expected = run_sql(
        """SELECT left(dt, 6) AS month_key, slice_name, count(*) AS row_count, min(audi_cnt) AS lowest,
            max(audi_cnt) AS highest, list(audi_cnt ORDER BY audi_cnt) AS ascending
        FROM chart_raw WHERE audi_cnt IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    joined = join_with_expected(
        estimates.approx_audience_quantiles(spark, data_dir),
        expected,
        list(expected.columns[:-1]),
    )
    for group in joined.itertuples():
        assert group.p50 <= group.p90 <= group.p99
        for quantile, estimate in (
            (0.5, group.p50),
            (0.9, group.p90),
            (0.99, group.p99),
        ):
            positions = np.flatnonzero(group.ascending == estimate) + 1
            assert (
                np.abs(positions - quantile * group.row_count).min()
                <= 0.005 * group.row_count + 1
            )


def test_ranks(spark, data_dir):
    expected = run_sql(
        f"""SELECT dt, movie_cd, audience, count(*) OVER (PARTITION BY dt) AS day_films,
            rank() OVER (PARTITION BY dt ORDER BY audience DESC) AS true_rank FROM ({FILM_DAYS_WITH_AUDIENCE})""",
        data_dir,
    )
    joined = join_with_expected(
        estimates.approx_rerank(spark, data_dir), expected, list(expected.columns[:-1])
    )
    error = (joined["approx_rank"] - joined["true_rank"]).abs()
    assert (error[joined[["approx_rank", "true_rank"]].min(axis=1) <= 10] == 0).all()
    assert (error <= (joined["day_films"] / 100).map(math.ceil)).all()
    assert joined["approx_rank"].between(1, joined["day_films"]).all()
    assert (joined.groupby(["dt", "audience"])["approx_rank"].nunique() == 1).all()
    assert (
        joined.sort_values("true_rank")
        .groupby("dt")["approx_rank"]
        .is_monotonic_increasing.all()
    )


def test_heavy_hitters(spark, data_dir):
    totals = run_sql(
        f"SELECT title, sum(views)::BIGINT AS views FROM ({PAGE_VIEWS}) GROUP BY title",
        data_dir,
    )
    expected = totals.set_index("title")["views"]
    actual = (
        estimates.wiki_heavy_hitters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("title")
    )
    assert actual.index.is_unique
    assert (actual["all_views"] == expected.sum()).all()
    assert set(expected.index[expected >= 0.001 * expected.sum()]) <= set(actual.index)
    assert (expected[actual.index] >= 0.0005 * expected.sum()).all()
    assert (
        (actual["views"] - expected[actual.index]).abs() <= 0.0005 * expected.sum()
    ).all()
