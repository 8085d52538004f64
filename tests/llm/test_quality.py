"""Test the quality rules.

Counts are checked against plain Python and SQL, estimates against known distributions, and verdicts against labels.
"""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from marquee.llm import queries
from marquee.llm.mcd import McdEstimator, chi_square_quantile
from marquee.llm.quality import BASE_COUNTS, QualityRules
from marquee.llm.text_statistics import text_statistics
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    colliding_columns_preserved,
    prose,
    records,
    with_colliding_columns,
    generate_words,
)
from tests.rows import to_multiset


def reference_quality_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\t",
        "#|",
        "😀",
        "\xa0",
        "\x85",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * size for size in range(8)),
        prose(rng, 100_000) * 2,
        "x " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    counts_df = make_documents_df(spark, enumerate(texts)).select(
        "text", text_statistics(col("text")).alias("counts")
    )
    for row in records(counts_df):
        assert tuple(
            row["counts"][name] for name in BASE_COUNTS
        ) == reference_quality_counts(row["text"] or "")


def test_chi_square_quantiles_match_tabulated_values():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 2, 6)] == pytest.approx(
        [5.024, 7.378, 14.449], 1e-3
    )


def test_mcd_estimate_is_robust_to_40_percent_outliers(spark):
    rng = np.random.default_rng(8)
    true_covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.3], [0, 0.3, 4]])
    clean = rng.multivariate_normal([5, -3, 0], true_covariance, 6000)
    contaminated = np.vstack(
        [clean, rng.multivariate_normal([12, -10, 9], 3 * np.eye(3), 4000)]
    )
    points = np.vstack([clean, contaminated, np.ones((50, 3))])
    cohorts = ["clean"] * 6000 + ["spoiled"] * 10000 + ["flat"] * 50
    vectors_df = spark.createDataFrame(
        pa.table({"cohort": cohorts, **{f"x{i}": points[:, i] for i in range(3)}})
    )
    estimator = McdEstimator([0.01] * 3)
    fits_df = estimator.fit(vectors_df)
    fits_by_cohort = {row["cohort"]: row for row in records(fits_df)}

    def get_estimate(cohort: str) -> tuple[np.ndarray, np.ndarray]:
        cholesky = np.array(
            [
                [fits_by_cohort[cohort].get(f"l{i}_{j}", 0) for j in range(3)]
                for i in range(3)
            ]
        )
        return (
            np.array([fits_by_cohort[cohort][f"m{i}"] for i in range(3)]),
            cholesky @ cholesky.T,
        )

    for cohort, tolerance in (("clean", 0.1), ("spoiled", 0.2)):
        assert get_estimate(cohort)[0] == pytest.approx([5, -3, 0], abs=0.1)
        assert get_estimate(cohort)[1] == pytest.approx(
            true_covariance, rel=tolerance, abs=0.1
        )
    assert get_estimate("flat")[1] == pytest.approx(0.01**2 * np.eye(3), abs=1e-9)
    mean, covariance = get_estimate("spoiled")
    expected = np.einsum(
        "ij,jk,ik->i",
        contaminated - mean,
        np.linalg.inv(covariance),
        contaminated - mean,
    )
    distances_df = estimator.with_distance(
        vectors_df.join(fits_df, "cohort").filter("cohort = 'spoiled'")
    )
    assert np.sort(distances_df.toArrow()["squared_distance"]) == pytest.approx(
        np.sort(expected)
    )


def test_filter_uses_document_cohort_or_falls_back_to_broader_cohort(
    spark, either_plan
):
    rng = random.Random(9)

    def generate_table_text() -> str:
        return " | ".join(generate_words(rng, 100))

    valid_rows = [
        (prose(rng, rng.randint(12, 400)), "aa", source)
        for source in ("news", None)
        for _ in range(100)
    ]
    valid_rows += [(generate_table_text(), "aa", "tables") for _ in range(50)]
    valid_rows += [valid_rows[0], (prose(rng, 60_000), "aa", "news")]
    valid_rows += [(prose(rng, 80), "aa", "rare"), (prose(rng, 80), None, None)]
    outliers = [
        (generate_table_text(), *cohort)
        for cohort in (("aa", "news"), ("aa", None), ("aa", "rare"), (None, "tables"))
    ]
    outliers += [
        (prose(rng, 200).upper(), "aa", "news"),
        (prose(rng, 200), "aa", "tables"),
    ]
    base_failures = [
        (text, "aa", "news")
        for text in [*EDGE_CASE_TEXTS, prose(rng, 9), prose(rng, 45) * 2]
    ]
    input_df = with_colliding_columns(
        make_documents_df(
            spark, [(None, *row) for row in valid_rows + outliers + base_failures]
        )
    ).withColumn("kept", lit(0))
    filtered_rows = records(QualityRules().filter(input_df))
    assert Counter(
        (row["text"], row["lang"], row["source"]) for row in filtered_rows
    ) == Counter(valid_rows)
    assert list(filtered_rows[0]) == input_df.columns and colliding_columns_preserved(
        filtered_rows
    )


def test_only_base_rules_apply_with_too_few_documents(spark):
    at_repetition_limit = "a b c d e a b c d e " + " ".join(map(str, range(40)))
    texts = [
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 #",
        at_repetition_limit,
        at_repetition_limit[:-3],
    ]
    verdicts_df = QualityRules().judge(make_documents_df(spark, enumerate(texts)))
    expected = {
        (0, True, False, None),
        (1, False, True, None),
        (2, False, True, None),
        (3, True, False, None),
    }
    assert (
        set(to_multiset(verdicts_df, "doc_id", "base_failed", "kept", "distance"))
        == expected
    )


def test_verdicts_match_sample_labels(spark, larger_tables):
    verdicts_df = queries.quality_verdicts(spark, larger_tables).filter(
        "NOT base_failed"
    )
    labelled_df = verdicts_df.join(
        queries.read_table(spark, larger_tables, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.05
