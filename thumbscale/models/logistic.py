"""Estimate the odds ratio of a free copy by unpenalised logistic regression, controlling for continuous playtime."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, log1p

from thumbscale.operators.rates import count_outcomes
from thumbscale.session import checkpoint

log = logging.getLogger(__name__)

MAX_PASSES = 200

# A large step with an expected log-likelihood gain below this indicates that the coefficients are diverging.
_GAIN_TOLERANCE = 1e-20

# Newton's method converges quadratically, so once a step is smaller than this many standard errors, the next
# iterate is accurate to double precision.
_STEP_TOLERANCE = 1e-7


class _LikelihoodEvaluation(NamedTuple):
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def playtime_adjusted_effect(reviews: DataFrame) -> DataFrame:
    """Regress recommendation on the free-copy flag and a possibly non-monotonic quadratic in ``ln(1 + minutes)``."""
    log_mins = log1p("mins")
    terms = {
        "intercept": lit(1),
        "free": col("received_for_free"),
        "log_mins": log_mins,
        "log_mins_sq": log_mins * log_mins,
    }
    return fit_logistic(count_outcomes(reviews, ["received_for_free", "mins"]), terms)


def fit_logistic(
    counts_df: DataFrame, terms: Mapping[str, Column], max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return the maximum-likelihood coefficient, standard error and odds ratio for each of a small set of terms.

    Each row of ``counts_df`` has ``pos`` successes in ``n`` trials. Each iteration runs one aggregation. Steps that
    lower the likelihood are halved; Spark's built-in GLM has no step halving, so a single playtime outlier can
    destabilise it. Values are null if the likelihood has no unique finite maximum. Raises ``ArithmeticError`` if
    the solver neither converges nor detects that case within ``max_passes``.
    """
    design_cols = [
        term.cast("double").alias(f"x{index}")
        for index, term in enumerate(terms.values())
    ]
    fit = _maximise_likelihood(
        checkpoint(counts_df.select("n", "pos", *design_cols)), len(terms), max_passes
    )
    if fit is None:
        log.warning("the logistic model has no single finite maximum")
    coefficients, std_errors = (
        pa.array(values, pa.float64()) for values in fit or [[None] * len(terms)] * 2
    )
    table = pa.table(
        {"term": list(terms), "coefficient": coefficients, "std_error": std_errors}
    )
    return counts_df.sparkSession.createDataFrame(table).withColumn(
        "odds_ratio", exp("coefficient")
    )


def _maximise_likelihood(
    design_df: DataFrame, n_terms: int, max_passes: int
) -> tuple[np.ndarray, np.ndarray] | None:
    coefficients = np.zeros(n_terms)
    step = np.zeros(n_terms)
    best_log_likelihood = -np.inf
    for _ in range(max_passes):
        evaluation = _evaluate_likelihood(design_df, coefficients + step)
        if evaluation.log_likelihood < best_log_likelihood - 1e-10 * abs(
            best_log_likelihood
        ):
            step /= 2
            continue
        coefficients = coefficients + step
        best_log_likelihood = evaluation.log_likelihood
        covariance = _invert_information_matrix(evaluation.information)
        if covariance is None:
            return None
        step = covariance @ evaluation.gradient
        std_errors = np.sqrt(np.diag(covariance))
        if np.all(
            np.abs(step) < np.maximum(_STEP_TOLERANCE * np.minimum(std_errors, 1), 1e-9)
        ):
            return coefficients + step, std_errors
        if step @ evaluation.gradient < _GAIN_TOLERANCE:
            return None
    raise ArithmeticError(f"the logistic model did not converge in {max_passes} passes")


def _evaluate_likelihood(
    design_df: DataFrame, coefficients: np.ndarray
) -> _LikelihoodEvaluation:
    terms = [f"x{index}" for index in range(len(coefficients))]
    log_odds = sum(
        float(value) * col(term)
        for value, term in zip(coefficients, terms, strict=True)
    )
    # Compute both probabilities directly, because 1 - p loses precision when p is close to 1.
    fitted_df = design_df.withColumn("log_odds", log_odds).selectExpr(
        "*", "1 / (1 + exp(-log_odds)) AS yes", "1 / (1 + exp(log_odds)) AS no"
    )
    sum_exprs = [
        "pos * log_odds - n * (greatest(log_odds, 0) + log1p(exp(-abs(log_odds))))",
        *(f"(pos * no - (n - pos) * yes) * {term}" for term in terms),
        *(f"n * yes * no * {row} * {column}" for row in terms for column in terms),
    ]
    totals = np.array(
        fitted_df.selectExpr(
            *(f"coalesce(sum({expr}), 0)" for expr in sum_exprs)
        ).first()
    )
    return _LikelihoodEvaluation(
        totals[0],
        totals[1 : len(terms) + 1],
        totals[len(terms) + 1 :].reshape(len(terms), -1),
    )


def _invert_information_matrix(information: np.ndarray) -> np.ndarray | None:
    """Return the inverse of the information matrix, or ``None`` if the terms are collinear."""
    scale = np.sqrt(np.outer(np.diag(information), np.diag(information)))
    if not np.all(scale > 0) or np.linalg.cond(information / scale) > 1e13:
        return None
    return np.linalg.inv(information / scale) / scale
