"""Tests for the DataFrame operators, using a worked example and pandas as references."""

import random
from collections import Counter
from itertools import permutations

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marquee.operators import dimension
from marquee.operators.components import find_component_roots
from marquee.operators.enrich import fill_as_of, fill_from_dimension
from marquee.operators.merge import merge_slices, union_slices
from marquee.operators.per_day import apply_per_day
from marquee.operators.ranking import Ranking
from marquee.reports.concentration import CONCENTRATION, concentration
from marquee.schemas import (
    DATED_LABELS,
    FILM_LABELS,
    LONG,
    RAW_CHART,
    STRING,
    schema_of,
)
from marquee.session import using_settings
from tests.rows import (
    BOTH_DAYS,
    CHART_COLUMNS,
    FIRST_DAY,
    SECOND_DAY,
    TWO_DAYS,
    TWO_DAYS_DIMENSION,
    TWO_DAYS_ENRICHED,
    TWO_DAYS_MERGED,
    to_multiset,
    make_chart_row,
    table,
)

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
dimensions = st.dictionaries(
    st.sampled_from("ABCDEF"),
    st.tuples(st.sampled_from([None, "Y", "N"]), st.sampled_from([None, "K", "F"])),
)


@pytest.fixture
def raw(spark):
    return table(spark, RAW_CHART, TWO_DAYS)


def test_merge_matches_worked_example(raw, either_plan):
    merged = merge_slices(raw)
    assert to_multiset(merged, *CHART_COLUMNS) == TWO_DAYS_MERGED
    assert merged.where("rnum != chart_rank").isEmpty()


def test_merge_ignores_duplicates_and_row_order(spark):
    shuffled = table(
        spark, RAW_CHART, random.Random(1).sample(TWO_DAYS * 3, 3 * len(TWO_DAYS))
    ).repartition(5)
    assert to_multiset(merge_slices(shuffled), *CHART_COLUMNS) == TWO_DAYS_MERGED


def test_merge_keeps_conflicting_rows_and_does_not_fill_null_key_rows(
    spark, either_plan
):
    rows = [
        ("all", "A", 5),
        ("multi_Y", "A", 5),
        ("multi_N", "A", 6),
        ("all", None, None),
        ("multi_Y", None, None),
    ]
    merged = merge_slices(
        table(spark, RAW_CHART, [make_chart_row(FIRST_DAY, *row) for row in rows])
    )
    assert to_multiset(
        merged, "movie_cd", "audi_cnt", "multi_movie_yn", "chart_rank"
    ) == Counter(
        [
            ("A", 6, "N", 1),
            ("A", 5, "N", 2),
            ("A", 5, "Y", 2),
            (None, None, None, None),
            (None, None, "Y", None),
        ]
    )


def test_union_fills_missing_columns_with_nulls(spark):
    df = spark.range(1).select("id")
    unioned = union_slices(
        [df, df, df.withColumn("a", lit("Y")), df.withColumn("b", lit("K"))]
    )
    assert to_multiset(unioned) == {
        (0, None, None): 2,
        (0, "Y", None): 1,
        (0, None, "K"): 1,
    }


@few_examples
@given(
    st.lists(
        st.none() | st.integers(-3, 3) | st.integers(-(2**50), 2**50),
        min_size=10,
        max_size=60,
    )
)
def test_ranks_match_pandas(spark, either_plan, values):
    rows = [
        {"dt": BOTH_DAYS[serial % 4 == 0], "serial": serial, "value": value}
        for serial, value in enumerate(values)
    ]
    methods = {
        "average": "average",
        "min": "min",
        "max": "max",
        "dense": "dense",
        "ordinal": "first",
    }
    ranking = Ranking(
        "dt", "value", {rule: rule for rule in methods}, tie_break=["serial"]
    )
    ranked = (
        ranking.apply(table(spark, schema_of(dt=STRING, serial=LONG, value=LONG), rows))
        .orderBy("serial")
        .toArrow()
    )
    by_day = pd.DataFrame(rows).astype({"value": float}).groupby("dt")["value"]
    for rule, method in methods.items():
        expected = [
            None if pd.isna(rank) else int(rank)
            for rank in by_day.rank(method=method, ascending=False)
        ]
        assert ranked[rule].to_pylist() == expected


@pytest.mark.parametrize("rule", ["median", "ordinal"])
def test_ranking_rejects_unknown_or_nondeterministic_rule(rule):
    with pytest.raises(ValueError):
        Ranking("dt", "value", {"rank": rule})


@few_examples
@given(dimensions, dimensions, st.sampled_from(["stored", "incoming"]))
def test_upsert_matches_pandas(spark, stored, incoming, prefer):
    def to_spark_df(films):
        return table(
            spark,
            FILM_LABELS,
            [dict(zip(FILM_LABELS.names, (code, *films[code]))) for code in films],
        )

    def to_pandas_df(films):
        return pd.DataFrame(
            list(films.values()),
            index=list(films),
            columns=FILM_LABELS.names[1:],
            dtype="string",
        )

    preferred, fallback = (
        (stored, incoming) if prefer == "stored" else (incoming, stored)
    )
    combined = to_pandas_df(preferred).combine_first(to_pandas_df(fallback))
    expected = Counter(
        tuple(None if pd.isna(value) else value for value in row)
        for row in combined.itertuples()
    )
    assert (
        to_multiset(
            dimension.upsert(to_spark_df(stored), to_spark_df(incoming), prefer).drop(
                "change"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "days", sorted(set(permutations([FIRST_DAY, SECOND_DAY, SECOND_DAY])))
)
def test_merge_chart_labels_is_idempotent_and_order_independent(spark, raw, days):
    labels = table(spark, DATED_LABELS, [])
    for day in days:
        labels = dimension.merge_chart_labels(labels, raw.where(col("dt") == day))
    assert to_multiset(labels) == to_multiset(dimension.get_earliest_labels(raw))
    assert to_multiset(dimension.select_labels(labels)) == TWO_DAYS_DIMENSION


def test_as_of_join_matches_incremental_enrichment(spark, raw, either_plan):
    merged = merge_slices(raw)
    known_labels = table(spark, FILM_LABELS, [])
    incremental_rows = Counter()
    for day in BOTH_DAYS:
        daily_chart = merged.where(col("dt") == day)
        known_labels = dimension.upsert(
            known_labels, dimension.get_earliest_labels(daily_chart)
        )
        incremental_rows += to_multiset(
            fill_from_dimension(daily_chart, known_labels), *CHART_COLUMNS
        )
    assert (
        to_multiset(
            fill_as_of(merged, dimension.get_earliest_labels(raw)), *CHART_COLUMNS
        )
        == incremental_rows
        == TWO_DAYS_ENRICHED
    )


@pytest.mark.parametrize(
    ("prefer", "nations"), [("chart", {("F",), ("K",)}), ("dimension", {("F",)})]
)
def test_label_conflicts_resolve_to_preferred_source(raw, prefer, nations):
    filled = fill_from_dimension(raw, dimension.get_earliest_labels(raw), prefer)
    assert filled.count() == len(TWO_DAYS)
    assert set(to_multiset(filled.where("movie_cd = 'C'"), "rep_nation_cd")) == nations


def test_connected_components_handle_long_chains_and_hubs(spark, either_plan):
    chain = random.Random(3).sample(range(100), 100)
    pairs = [
        *zip(chain, chain[1:]),
        *((299, spoke) for spoke in range(200, 299)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    edges = table(
        spark,
        schema_of(left=LONG, right=LONG),
        [{"left": left, "right": right} for left, right in pairs],
    )
    expected = {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys(range(201, 300), 200),
        601: 600,
    }
    assert to_multiset(find_component_roots(edges, "left", "right")) == Counter(
        expected.items()
    )


def test_apply_per_day_passes_each_day_in_batches(spark, raw, either_plan):
    def summarize_batch_sizes(batches, factor):
        batch_sizes = [len(batch) for batch in batches]
        return pa.table(
            {"largest": [max(batch_sizes)], "rows": [sum(batch_sizes) * factor]}
        )

    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        results = to_multiset(
            apply_per_day(
                raw,
                summarize_batch_sizes,
                schema_of(rows=LONG, largest=LONG),
                {"factor": 10},
            )
        )
    assert results == Counter([(90, 4), (60, 4)])


def test_apply_per_day_preserves_precision_of_nullable_longs(spark):
    daily_chart = table(
        spark,
        RAW_CHART,
        [
            make_chart_row(FIRST_DAY, "all", "A", audience)
            for audience in (2**53 + 1, None, 2)
        ],
    )
    results = apply_per_day(daily_chart, concentration, CONCENTRATION, {"portion": 0.5})
    assert to_multiset(results, "row_count", "audience", "rows_for_half") == {
        (2, 2**53 + 3, 1): 1
    }
