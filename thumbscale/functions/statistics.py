"""Statistics for 2x2 contingency tables.

``a`` and ``b`` count exposed rows with and without the outcome; ``c`` and ``d`` do the same for unexposed rows.
A statistic that would divide by zero is null, so a sparse stratum cannot fail a job.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    floor,
    least,
    lit,
    log,
    sequence,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from thumbscale.functions.exact import cross_product_difference

CELLS = ("a", "b", "c", "d")

# P-values below this threshold are reported as zero.
MIN_P_VALUE = 1e-300

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96

_TAIL_TERMS = 60
_SERIES_LIMIT = 8

# Allow for floating-point error when comparing equally probable tables.
_FISHER_TOLERANCE_FACTOR = 1.0000001


class ContingencyTable(NamedTuple):
    """Cell counts and marginal totals. Can be unpacked as arguments, as in ``chi_square(*get_contingency_table())``."""

    a: Column
    b: Column
    c: Column
    d: Column

    @property
    def exposed(self) -> Column:
        return self.a + self.b

    @property
    def unexposed(self) -> Column:
        return self.c + self.d

    @property
    def positive(self) -> Column:
        return self.a + self.c

    @property
    def negative(self) -> Column:
        return self.b + self.d

    @property
    def n(self) -> Column:
        return self.exposed + self.unexposed

    @property
    def rate_exposed(self) -> Column:
        return try_divide(self.a, self.exposed)

    @property
    def rate_unexposed(self) -> Column:
        return try_divide(self.c, self.unexposed)

    @property
    def has_both_groups(self) -> Column:
        return (self.exposed > 0) & (self.unexposed > 0)

    def minus(self, other: ContingencyTable) -> ContingencyTable:
        return ContingencyTable(
            *(left - right for left, right in zip(self, other, strict=True))
        )


def get_contingency_table(prefix: str = "") -> ContingencyTable:
    """Return columns ``a`` to ``d`` as a contingency table, with an optional prefix like ``total_`` or ``total.``."""
    return ContingencyTable(*(col(prefix + name) for name in CELLS))


def rate_difference(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the exposed rate minus the unexposed rate, in percentage points. Equal rates give exactly zero."""
    return try_divide(
        100 * cross_product_difference(a, b, c, d), (a + b).cast("double") * (c + d)
    )


def effect_sign(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the exact sign of the rate difference: 1, -1, or 0 if the rates are equal or a group is empty."""
    return signum(cross_product_difference(a, b, c, d)).cast("int")


def chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute Pearson's chi-square statistic, without continuity correction."""
    margin_product = (a + b).cast("double") * (c + d) * (a + c) * (b + d)
    return try_divide(
        (a + b + c + d) * F.pow(cross_product_difference(a, b, c, d), 2), margin_product
    )


def phi(chi2: Column, n: Column) -> Column:
    """Compute the unsigned phi coefficient (effect size) from a chi-square statistic over ``n`` rows."""
    return sqrt(try_divide(chi2, n))


def chi_square_sf(x: Column, dof: Column | None = None) -> Column:
    """Compute the chi-square survival function (upper tail), with one degree of freedom by default.

    Accurate to about 13 digits down to ``MIN_P_VALUE``, whereas ``1 - CDF`` would round to zero
    below about 1e-16.
    """
    tail = _chi_square_sf_one_dof(x)
    if dof is not None:
        tail = _chi_square_sf_higher_dof(x, dof, tail)
    return _clamp_p_value(tail)


def _clamp_p_value(p: Column) -> Column:
    """Cap ``p`` at 1 and set values below ``MIN_P_VALUE`` to 0. The lambda ensures ``p`` is evaluated only once."""
    return transform(
        array(p), lambda p: when(p < MIN_P_VALUE, 0.0).when(p > 1, 1.0).otherwise(p)
    )[0]


def _chi_square_sf_one_dof(x: Column) -> Column:
    """Compute erfc(sqrt(x / 2)).

    Uses a series near zero and a continued fraction elsewhere (Abramowitz and Stegun 7.1.6, 7.1.14).
    """
    terms = sequence(lit(_TAIL_TERMS), lit(1))
    z = sqrt(x / 2)
    decay = exp(-x / 2) / math.sqrt(math.pi)
    series = aggregate(terms, lit(1.0), lambda acc, k: 1 + acc * x / (2 * k + 1))
    continued_fraction = aggregate(terms, z, lambda acc, k: z + k / (2 * acc))
    return when(x < _SERIES_LIMIT, 1 - 2 * z * decay * series).otherwise(
        decay / continued_fraction
    )


def _chi_square_sf_higher_dof(x: Column, dof: Column, one_dof_tail: Column) -> Column:
    """Compute the upper tail for ``dof`` degrees of freedom.

    Every two additional degrees of freedom add one term to a Poisson-like sum (Abramowitz and Stegun 26.4.4, 26.4.5).
    """
    parity = dof % 2
    log_x = log(x)
    first_log_term = -x / 2 + parity * (log_x + math.log(2 / math.pi)) / 2
    initial = struct(
        when(parity == 1, one_dof_tail).otherwise(0.0).alias("tail"),
        first_log_term.alias("log_term"),
    )

    def add_term(acc: Column, k: Column) -> Column:
        next_log_term = acc["log_term"] + log_x - log(2 * k + parity)
        return struct(
            (acc["tail"] + exp(acc["log_term"])).alias("tail"),
            next_log_term.alias("log_term"),
        )

    tail = aggregate(sequence(lit(1), floor(dof / 2)), initial, add_term)["tail"]
    return when(x == 0, 1.0).when(dof == 1, one_dof_tail).otherwise(tail)


def fisher_exact(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the two-sided p-value of Fisher's exact test.

    The cost grows with the smallest marginal total, so this is intended for sparse tables. All tables with the
    observed margins are indexed by the cell for the smaller group and the rarer outcome. Each table's probability is
    derived from the previous one by a recurrence, which avoids factorials.
    """
    table = ContingencyTable(a, b, c, d)
    n_group = least(table.exposed, table.unexposed)
    n_outcome = least(table.positive, table.negative)
    positive_is_rarer = table.positive <= table.negative
    observed = when(
        table.exposed <= table.unexposed, when(positive_is_rarer, a).otherwise(b)
    ).otherwise(when(positive_is_rarer, c).otherwise(d))
    opposite_offset = table.n - n_group - n_outcome

    def log_pmf_ratio(count: Column) -> Column:
        ratio = (
            (n_group - count + 1.0)
            * (n_outcome - count + 1)
            / (count.cast("double") * (opposite_offset + count))
        )
        return when(count == 0, 0.0).otherwise(log(ratio))

    def add_table(acc: Column, count: Column) -> Column:
        log_odds = acc["log_odds"] + log_pmf_ratio(count)
        odds = exp(log_odds)
        extreme_sum = acc["extreme"] + when(
            odds <= _FISHER_TOLERANCE_FACTOR, odds
        ).otherwise(0.0)
        return struct(
            log_odds.alias("log_odds"),
            extreme_sum.alias("extreme"),
            (acc["all"] + odds).alias("all"),
        )

    # Probabilities are relative to that of the observed table.
    first_log_odds = aggregate(
        sequence(lit(0), observed), lit(0.0), lambda acc, k: acc - log_pmf_ratio(k)
    )
    initial = struct(
        first_log_odds.alias("log_odds"),
        lit(0.0).alias("extreme"),
        lit(0.0).alias("all"),
    )
    counts = sequence(lit(0), least(n_group, n_outcome))
    return _clamp_p_value(
        aggregate(counts, initial, add_table, lambda acc: acc["extreme"] / acc["all"])
    )


def log_odds_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the log odds ratio, adding 0.5 to each cell (Haldane-Anscombe) so it stays finite with zero counts."""
    return log((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)))


def log_odds_variance(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the large-sample variance of :func:`log_odds_ratio`."""
    return 1 / (a + 0.5) + 1 / (b + 0.5) + 1 / (c + 0.5) + 1 / (d + 0.5)


def kappa(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute Cohen's kappa, the chance-corrected agreement (cells ``a`` and ``d``) between two binary ratings."""
    chance_disagreement = (a + b).cast("double") * (b + d) + (a + c).cast("double") * (
        c + d
    )
    return try_divide(2 * cross_product_difference(a, b, c, d), chance_disagreement)


def wilson_interval(
    n_positive: Column, n: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for a rate, without continuity correction."""
    centre = n_positive + z * z / 2
    half_width = z * sqrt(n_positive / n * (n - n_positive) + z * z / 4)
    lower = when(n_positive == 0, 0.0).otherwise((centre - half_width) / (n + z * z))
    upper = when(n_positive == n, 1.0).otherwise((centre + half_width) / (n + z * z))
    return lower, upper
