"""Empirical Bayes shrinkage of fail rates, to stabilize estimates for businesses with few inspections."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.plans.reports import compute_business_fail_counts
from platewatch.plans.scope import Scope, read_scoped
from platewatch.sources.workspace import checkpoint

PRIOR_RANGE = (0.01, 1000.0)

_GRID_POINTS = 21
_REFINEMENT_STEPS = 12


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the maximum likelihood alpha and beta within ``PRIOR_RANGE`` for the ``fail`` and ``total`` counts.

    The beta-binomial likelihood depends only on the histograms of the fail, non-fail and total counts, which Spark
    computes. With n inspections, each histogram has at most about sqrt(2n) distinct values, so the histograms are
    small enough to collect and the grid search needs no further pass over the table.
    """
    outcomes = counts.select(
        "fail", (F.col("total") - F.col("fail")).alias("other"), "total"
    )
    bins = (
        outcomes.unpivot([], None, "kind", "number")
        .groupBy("kind", "number")
        .count()
        .collect()
    )
    if not bins:
        return 1.0, 1.0
    histograms = {
        kind: np.array(sorted(row[1:] for row in bins if row.kind == kind)).T
        for kind in outcomes.columns
    }

    def sum_log_rising(kind: str, bases: np.ndarray) -> np.ndarray:
        values, frequencies = histograms[kind]
        return (
            _log_gamma(bases[:, None] + values) - _log_gamma(bases[:, None])
        ) @ frequencies

    # Coarse-to-fine grid search over log(alpha / beta) and log(alpha + beta). The likelihood has a narrow ridge
    # where alpha and beta grow together, and this parameterization aligns it with an axis.
    low, high = PRIOR_RANGE
    centre = np.array([0.0, np.log(2 * np.sqrt(low * high))])
    radius = np.log(high / low) * np.array([1.0, 0.5])
    for _ in range(_REFINEMENT_STEPS):
        log_odds, log_strength = np.meshgrid(
            *np.linspace(centre - radius, centre + radius, _GRID_POINTS).T
        )
        alpha, beta = (
            np.clip(
                np.exp(log_strength) / (1 + np.exp(sign * log_odds)), low, high
            ).ravel()
            for sign in (-1, 1)
        )
        best = np.argmax(
            sum_log_rising("fail", alpha)
            + sum_log_rising("other", beta)
            - sum_log_rising("total", alpha + beta)
        )
        centre = np.log([alpha[best] / beta[best], alpha[best] + beta[best]])
        radius = radius * [0.4, 0.7]
    return float(alpha[best]), float(beta[best])


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Approximate log-gamma up to an additive constant with Stirling's series, shifting the input for accuracy."""
    shifted = values + 8
    series = (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + 1 / (12 * shifted)
        - 1 / (360 * shifted**3)
    )
    return series - sum(np.log(values + offset) for offset in range(8))


def shrink_fail_rates(counts: DataFrame) -> DataFrame:
    """Add the fitted prior and the posterior mean ``shrunk_rate``. Fewer inspections mean stronger shrinkage."""
    counts = checkpoint(counts)
    alpha, beta = fit_beta_prior(counts)
    shrunk_rate = (F.col("fail") + alpha) / (F.col("total") + alpha + beta)
    return counts.withColumns(
        {
            "prior_alpha": F.lit(alpha),
            "prior_beta": F.lit(beta),
            "shrunk_rate": shrunk_rate,
        }
    )


def shrunk_fail_rates(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the shrunk fail rate of every business name, with no minimum number of inspections.

    One failure in one inspection is weak evidence, so each rate is shrunk toward that of a typical business. The
    amount of shrinkage is estimated from the data.
    """
    return shrink_fail_rates(
        compute_business_fail_counts(read_scoped(spark, data_dir, scope))
    )
