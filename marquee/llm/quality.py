"""Quality filtering: fixed base rules, followed by robust multivariate outlier detection per language and source.

Text statistics vary by language and source, and low-quality documents would bias the sample mean and covariance. Each
*cohort* therefore gets a minimum covariance determinant estimate, which tolerates up to half of its documents being
outliers. Only DataFrame operations are used, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from marquee.llm.frames import ROW_COLUMN, allow_skew_join, unwrap_rows
from marquee.llm.mcd import McdEstimator, chi_square_quantile
from marquee.llm.text_statistics import text_statistics
from marquee.operators.skew import broadcast_if_small
from marquee.store.scratch import ScratchSpace, keep

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Variance-stabilised feature expressions, mapped to their resolutions. Most good documents have no symbols or repeats,
# so without a resolution a single occurrence would give an infinite distance.
FEATURES = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / n_words)": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
}


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents with under ``min_words`` words, over ``max_repeat_percent`` repeated words, or outlier features.

    Estimates are fitted on all documents that pass the base rules. A cohort with fewer than ``min_cohort`` such
    documents falls back to its parent cohort, found by dropping the last ``cohorts`` column. If the whole table has
    too few, only the base rules apply. Null counts as its own language or source, and a null text is treated as empty.

    A feature vector is an outlier if its distance has a tail probability below ``tail`` under a normal distribution.
    Ratios are noisy for short texts, so the scatter matrix is scaled by ``1 + noise_words / n_words``. Duplicate rows
    are all counted and get identical results. Empty input produces empty output.
    """

    text_column: str = "text"
    cohorts: Sequence[str] = ("lang", "source")
    min_words: int = 10
    max_repeat_percent: int = 20
    min_cohort: int = 40
    tail: float = 1e-5
    noise_words: int = 50

    def judge(self, documents_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return ``passthrough_columns``, ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``distance`` per document.

        ``distance`` is null where only the base rules apply.
        """
        scored_df = self._judged(
            self._measured(documents_df, struct(*passthrough_columns or ["*"]))
        )
        return unwrap_rows(scored_df, *BASE_COUNTS, "base_failed", "kept", "distance")

    def filter(self, documents_df: DataFrame) -> DataFrame:
        """Return the documents that pass the quality checks, with only their original columns."""
        return unwrap_rows(
            self._judged(self._measured(documents_df, struct("*"))).filter("kept")
        )

    def _lineage(self) -> Column:
        """Return a document's cohort keys, ordered from the whole table to the most specific cohort."""
        values = array(*(col(name).cast("string") for name in self.cohorts)).cast(
            "array<string>"
        )
        return array(
            *(
                to_json(F.slice(values, 1, depth))
                for depth in range(len(self.cohorts) + 1)
            )
        )

    def _measured(
        self, documents_df: DataFrame, passthrough_struct: Column
    ) -> DataFrame:
        """Compute and materialise features in one pass. Columnar storage lets the estimator scan only the vectors."""
        counts = text_statistics(col(self.text_column))
        stats_df = documents_df.select(
            passthrough_struct.alias(ROW_COLUMN),
            self._lineage().alias("lineage"),
            counts.alias("counts"),
        )
        n_words = col("n_words")
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        features = {
            f"x{i}": when(~base_failed & (n_words > 0), expr(feature))
            for i, feature in enumerate(FEATURES)
        }
        return keep(
            stats_df.select(ROW_COLUMN, "lineage", "counts.*").withColumns(
                {"base_failed": base_failed, **features}
            )
        )

    def _judging_cohorts(self, vectors_df: DataFrame) -> DataFrame:
        """Map each leaf cohort (``own``) to the most specific enclosing ``cohort`` with at least ``min_cohort`` rows."""
        leaf_sizes_df = vectors_df.groupBy("lineage").count()
        leaf_cohort = element_at("lineage", -1).alias("own")
        hierarchy_df = leaf_sizes_df.select(
            leaf_cohort, "count", posexplode("lineage").alias("depth", "cohort")
        )
        eligible_df = (
            hierarchy_df.groupBy("cohort")
            .agg(F.sum("count").alias("size"))
            .filter(col("size") >= self.min_cohort)
        )
        return (
            hierarchy_df.join(allow_skew_join(eligible_df), "cohort")
            .groupBy("own")
            .agg(max_by("cohort", "depth").alias("cohort"))
        )

    def _judged(self, features_df: DataFrame) -> DataFrame:
        estimator = McdEstimator(list(FEATURES.values()))
        feature_columns = [f"x{i}" for i in range(len(FEATURES))]
        vectors_df = features_df.filter(col("x0").isNotNull()).select(
            "lineage", *feature_columns
        )
        with ScratchSpace(features_df.sparkSession) as scratch:
            cohort_mapping_df = scratch.keep(self._judging_cohorts(vectors_df))
            members_df = vectors_df.select(
                explode("lineage").alias("cohort"), *feature_columns
            )
            members_df = scratch.keep(
                members_df.join(
                    broadcast_if_small(cohort_mapping_df), "cohort", "left_semi"
                )
            )
            estimates_df = broadcast_if_small(
                keep(cohort_mapping_df.join(estimator.fit(members_df), "cohort"))
            )
        joined_df = features_df.withColumn("own", element_at("lineage", -1)).join(
            estimates_df, "own", "left"
        )
        adjusted_sq_distance = col("squared_distance") * try_divide(
            "n_words", col("n_words") + self.noise_words
        )
        is_outlier = coalesce(
            adjusted_sq_distance > chi_square_quantile(1 - self.tail, len(FEATURES)),
            lit(False),
        )
        result_columns = {
            "distance": sqrt(adjusted_sq_distance),
            "kept": ~col("base_failed") & ~is_outlier,
        }
        return estimator.with_distance(joined_df).withColumns(result_columns)
