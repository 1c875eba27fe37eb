"""Shrink noisy per-game effect estimates toward the pooled effect, as in a random-effects meta-analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, least, lit

from thumbscale.functions.statistics import (
    CELLS,
    get_contingency_table,
    log_odds_ratio,
    log_odds_variance,
)
from thumbscale.session import checkpoint

MIN_REVIEWS_PER_CHANNEL = 5

_MAX_PASSES = 200


def shrunk_effects(
    tables: DataFrame, min_reviews: int = MIN_REVIEWS_PER_CHANNEL
) -> DataFrame:
    """Compute raw, shrunk and pooled odds ratios for tables with at least ``min_reviews`` in each channel.

    ``tau2`` is the between-table variance of the true log odds ratios. The smaller it is relative to a table's
    sampling variance, the stronger the shrinkage for that table.
    """
    table = get_contingency_table()
    estimates = checkpoint(
        tables.filter(least(table.exposed, table.unexposed) >= min_reviews)
        .withColumns(
            {"effect": log_odds_ratio(*table), "variance": log_odds_variance(*table)}
        )
        .drop(*CELLS)
    )
    pooled_effect, tau2 = _paule_mandel(estimates)
    shrunk_effect = pooled_effect + (col("effect") - pooled_effect) * tau2 / (
        tau2 + col("variance")
    )
    output_columns = {
        "raw_odds_ratio": exp("effect"),
        "shrunk_odds_ratio": exp(shrunk_effect),
        "common_odds_ratio": exp(lit(pooled_effect)),
        "tau2": lit(tau2),
    }
    return estimates.withColumns(output_columns).drop("effect", "variance")


def _paule_mandel(estimates: DataFrame) -> tuple[float, float]:
    """Estimate the pooled effect and between-table variance using the Paule-Mandel method.

    Solves for the variance at which the generalized Q statistic equals its expectation. 1/Q is concave and nearly
    linear in that variance, so Newton's method converges from zero in a few iterations, each one aggregation.
    """
    pooled_effect, tau2 = 0.0, 0.0
    for _ in range(_MAX_PASSES):
        weighted = estimates.select(
            (1 / (col("variance") + tau2)).alias("w"),
            (col("effect") - pooled_effect).alias("y"),
        )
        count, w, wy, wyy, ww, wwy, wwyy = weighted.selectExpr(
            "count(*)",
            "sum(w)",
            "sum(w * y)",
            "sum(w * y * y)",
            "sum(w * w)",
            "sum(w * w * y)",
            "sum(w * w * y * y)",
        ).first()
        if count == 0:
            return pooled_effect, tau2
        shift = wy / w
        pooled_effect += shift
        q_statistic = wyy - shift * wy
        expected_q = count - 1
        if expected_q == 0 or q_statistic <= expected_q * (1 + 1e-12):
            return pooled_effect, tau2
        neg_q_derivative = wwyy - 2 * shift * wwy + shift**2 * ww
        tau2 += (q_statistic / expected_q - 1) * q_statistic / neg_q_derivative
    raise ArithmeticError(
        f"the between-table variance did not converge in {_MAX_PASSES} passes"
    )
