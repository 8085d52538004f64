"""Minimum covariance determinant (MCD) estimation for any number of cohorts at once, using only SQL expressions.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999), and Boudt
et al., "The Minimum Regularized Covariance Determinant Estimator" (2020). A concentration step (C-step) refits on the
half of the rows closest to the previous estimate. Here each step is a single scan: moments are aggregated into narrow
distance bins (the ``ring`` column), and bins are selected in ascending order until they cover half of the rows, with
a fractional weight on the last one. A cohort's rows are never sorted or collected.

Vectors are stored in the columns ``x0, x1, ...``. An estimate is a row with the centre ``m0, m1, ...`` and the lower
Cholesky factor ``l0_0, l1_0, ...`` of the scatter matrix.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from marquee.operators.skew import MAX_SALT_BUCKETS, fits_broadcast
from marquee.settings import ROWS_PER_SALT
from marquee.store.scratch import ScratchSpace, keep

_BINS_PER_DOUBLING = 16
_MIN_BIN_DISTANCE = 1e-6
_REWEIGHTED_SHARE = 0.975
_NORMAL_IQR = 1.349
_SERIES_TERMS = 1000


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    half_value = value / 2
    powers = (dof / 2 + term for term in range(_SERIES_TERMS))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, float(_SERIES_TERMS)
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _make_estimate_joiner(
    vectors_df: DataFrame, reference_df: DataFrame, scratch: ScratchSpace
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins estimates to vectors: a broadcast join if ``reference_df`` fits, else a salted join."""
    if fits_broadcast(reference_df):
        return lambda estimates_df: vectors_df.join(broadcast(estimates_df), "cohort")
    n_salts = least(
        ceil(count("*") / ROWS_PER_SALT.get(vectors_df.sparkSession)),
        lit(MAX_SALT_BUCKETS),
    )
    salt_counts_df = scratch.keep(
        vectors_df.groupBy("cohort").agg(n_salts.alias("salts"))
    )
    hashed_df = vectors_df.withColumn(
        "salt", xxhash64(monotonically_increasing_id())
    ).join(salt_counts_df, "cohort")
    salted_df = scratch.keep(
        hashed_df.withColumn("salt", pmod("salt", "salts")).drop("salts")
    )
    exploded_salts = explode(sequence(lit(0), col("salts") - 1))
    return lambda estimates_df: salted_df.join(
        estimates_df.join(salt_counts_df, "cohort").withColumn("salt", exploded_salts),
        ["cohort", "salt"],
    )


@dataclass(frozen=True)
class McdEstimator:
    """Regularised MCD estimator for vectors with one component per entry in ``resolutions``.

    A resolution is the scale below which differences in a component are negligible. Its square is added to the
    variance, which keeps the scatter matrix non-singular when most rows are identical. Iteration stops once no log
    determinant decreases by more than ``tolerance``, or after ``max_steps`` steps.
    """

    resolutions: Sequence[float]
    tolerance: float = 0.01
    max_steps: int = 30

    @property
    def _axes(self) -> range:
        return range(len(self.resolutions))

    @property
    def _products(self) -> dict[str, str]:
        """The SQL terms summed to compute the row count and the first and second moments, keyed by output column."""
        cross_products = {
            f"s{i}_{j}": f"x{i} * x{j}" for i in self._axes for j in range(i + 1)
        }
        return {"n": "1D", **{f"s{i}": f"x{i}" for i in self._axes}, **cross_products}

    def fit(self, vectors_df: DataFrame) -> DataFrame:
        """Compute the reweighted estimate for each ``cohort`` from all its rows. ``vectors_df`` should be materialised.

        The search is initialised from both the mean and the median, and the result with the smaller determinant is used.
        """
        with ScratchSpace(vectors_df.sparkSession) as scratch:
            estimates_df = scratch.keep(self._starts(vectors_df))
            join_to_vectors = _make_estimate_joiner(vectors_df, estimates_df, scratch)
            for _ in range(self.max_steps):
                estimates_df = scratch.keep(
                    self._concentrated(join_to_vectors(estimates_df.drop("before")))
                )
                if estimates_df.filter(
                    col("before") - col("log_det") > self.tolerance
                ).isEmpty():
                    break
            rank = row_number().over(
                Window.partitionBy("cohort").orderBy(F.round("log_det", 9), "start")
            )
            best_df = scratch.keep(
                estimates_df.withColumn("place", rank).filter("place = 1")
            )
            inlier_cutoff = chi_square_quantile(
                _REWEIGHTED_SHARE, len(self.resolutions)
            )
            inliers_df = self.with_distance(join_to_vectors(best_df)).filter(
                col("squared_distance") <= inlier_cutoff
            )
            return keep(
                self._estimates(
                    self._sums(inliers_df, "cohort"), _REWEIGHTED_SHARE, "cohort"
                )
            )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add ``squared_distance``, the squared Mahalanobis distance, to rows containing a vector and an estimate."""
        for i in self._axes:
            substitution_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            df = df.selectExpr(
                "*", f"(x{i} - m{i}{substitution_terms}) / l{i}_{i} AS z{i}"
            )
        return df.selectExpr(
            "*", " + ".join(f"z{i} * z{i}" for i in self._axes) + " AS squared_distance"
        )

    def _sums(self, vectors_df: DataFrame, *keys: str) -> DataFrame:
        return vectors_df.groupBy(*keys).agg(
            *(expr(f"sum({term}) AS {name}") for name, term in self._products.items())
        )

    def _estimates(
        self, sums_df: DataFrame, support_fraction: float, *keys: str
    ) -> DataFrame:
        """Build estimates from moment sums over the central ``support_fraction``, with a normal consistency correction."""
        n_dims = len(self.resolutions)
        consistency_factor = (
            1.0
            if support_fraction == 1
            else support_fraction
            / chi_square_cdf(chi_square_quantile(support_fraction, n_dims), n_dims + 2)
        )
        df = sums_df.selectExpr("*", *(f"s{i} / n AS m{i}" for i in self._axes))

        def build_residual_expr(i: int, j: int) -> str:
            return f"{consistency_factor}D * (s{i}_{j} / n - m{i} * m{j})" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )

        for j, resolution in enumerate(self.resolutions):
            pivot = f"sqrt({build_residual_expr(j, j)} + {resolution**2}D)"
            off_diagonal_exprs = (
                f"({build_residual_expr(i, j)}) / {pivot} AS l{i}_{j}"
                for i in range(j + 1, n_dims)
            )
            df = df.selectExpr("*", f"{pivot} AS l{j}_{j}", *off_diagonal_exprs)
        cholesky_columns = (f"l{i}_{j}" for i in self._axes for j in range(i + 1))
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return df.selectExpr(
            *keys,
            *(f"m{i}" for i in self._axes),
            *cholesky_columns,
            f"{log_det} AS log_det",
        )

    def _starts(self, vectors_df: DataFrame) -> DataFrame:
        mean_init_df = self._estimates(
            self._sums(vectors_df, "cohort"), 1, "cohort"
        ).withColumn("start", lit("mean"))
        # Rounding limits the number of distinct values that the exact percentile aggregation has to track.
        rounded = (
            f"round(x{i} / {resolution / 4}D) * {resolution / 4}D"
            for i, resolution in enumerate(self.resolutions)
        )
        quartiles = (
            expr(f"percentile({value}, array(0.25, 0.5, 0.75)) AS q{i}")
            for i, value in enumerate(rounded)
        )
        robust_scales = (f"(q{i}[2] - q{i}[0]) / {_NORMAL_IQR}D" for i in self._axes)
        median_init_df = vectors_df.groupBy("cohort").agg(*quartiles)
        median_init_df = median_init_df.selectExpr(
            "cohort",
            "'median' AS start",
            *(f"q{i}[1] AS m{i}" for i in self._axes),
            *(
                f"hypot({scale}, {self.resolutions[i]}D) AS l{i}_{i}"
                for i, scale in enumerate(robust_scales)
            ),
            *(f"0D AS l{i}_{j}" for i in self._axes for j in range(i)),
        )
        return (
            mean_init_df.drop("log_det")
            .unionByName(median_init_df)
            .withColumn("log_det", lit(math.inf))
        )

    def _concentrated(self, df: DataFrame) -> DataFrame:
        keys = "cohort", "start", "before"
        distance_bin = floor(
            log2(col("squared_distance") + _MIN_BIN_DISTANCE) * _BINS_PER_DOUBLING
        )
        binned_df = self.with_distance(df).withColumns(
            {"before": col("log_det"), "ring": distance_bin}
        )
        estimate_window = Window.partitionBy("cohort", "start")
        support_size = floor(
            (F.sum("n").over(estimate_window) + len(self.resolutions) + 1) / 2
        )
        rows_needed = (
            support_size - F.sum("n").over(estimate_window.orderBy("ring")) + col("n")
        )
        bin_sums_df = self._sums(binned_df, *keys, "ring").withColumn(
            "weight", least(rows_needed / col("n"), lit(1.0))
        )
        grouped_support = bin_sums_df.filter("weight > 0").groupBy(*keys)
        sums_df = grouped_support.agg(
            *(expr(f"sum(weight * {name}) AS {name}") for name in self._products)
        )
        return self._estimates(sums_df, 0.5, *keys)
