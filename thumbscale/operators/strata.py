"""Compare and pool strata. Inputs must be pre-aggregated to one row of counts per stratum."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    exp,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    signum,
    struct,
    try_divide,
    when,
)

from thumbscale.functions.exact import (
    cross_product_difference,
    fraction_sort_key,
    decimal_product,
)
from thumbscale.functions.statistics import (
    CELLS,
    get_contingency_table,
    chi_square_sf,
    effect_sign,
    fisher_exact,
    log_odds_ratio,
    log_odds_variance,
    rate_difference,
)
from thumbscale.operators.contingency import with_chi2_test
from thumbscale.operators.totals import (
    sum_by_group,
    grand_total,
    build_sum_exprs,
    pad_missing_labels,
)
from thumbscale.spec import PLAYTIME_LABELS

# Anything closer to zero than this is floating-point noise.
_ZERO_TOLERANCE = 1e-9

# Conventional minimum expected cell count for the chi-square approximation.
MIN_EXPECTED_CELL = 5


def summarise_bands(tables: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise each group of bands: sign consistency, largest effect, and the pooled rate's peak and monotonicity.

    Effects are compared only for bands with both channels. Rates are compared as exact fractions, and ties go to
    the first band.
    """
    a, b, c, d = table = get_contingency_table()
    band_window = Window.partitionBy(*by).orderBy("band")
    abs_diff_numerator = F.abs(decimal_product(a, d) - decimal_product(b, c))
    bands = tables.withColumns(
        {
            "sign": when(table.has_both_groups, effect_sign(*table)),
            "size": fraction_sort_key(
                abs_diff_numerator, decimal_product(table.exposed, table.unexposed)
            ),
            "rate": fraction_sort_key(table.positive, table.n),
        }
    ).withColumns(
        {
            "previous_rate": lag("rate").over(band_window),
            "earliness": -row_number().over(band_window),
        }
    )

    def argmax_band(col_name: str) -> Column:
        return max_by("band", when(isnotnull(col_name), struct(col_name, "earliness")))

    rate = col("rate")
    previous_rate = col("previous_rate")
    return bands.groupBy(*by).agg(
        count("sign").cast("int").alias("n_compared"),
        (F.abs(F.sum("sign")) == count("sign")).alias("same_sign"),
        argmax_band("size").alias("largest_band"),
        argmax_band("rate").alias("peak_band"),
        (
            (count_if(rate < previous_rate) == 0)
            | (count_if(rate > previous_rate) == 0)
        ).alias("monotonic"),
    )


def simpson_reversals(tables: DataFrame, by: Sequence[str]) -> DataFrame:
    """Detect Simpson's paradox per group by comparing the signs of the crude and stratum-adjusted differences."""

    def sign_with_tolerance(value: Column) -> Column:
        return when(F.abs(value) > _ZERO_TOLERANCE, signum(value)).otherwise(0)

    table = get_contingency_table()
    difference = rate_difference(*table)
    weight = table.exposed / table.n * table.unexposed
    groups = tables.groupBy(*by).agg(
        count(difference).cast("int").alias("n_compared"),
        try_divide(F.sum(weight * difference), F.sum(weight)).alias("adjusted_pp"),
        F.sum(sign_with_tolerance(difference)).alias("sum_of_signs"),
        *build_sum_exprs(CELLS),
    )
    crude_sign = sign_with_tolerance(col("crude_pp"))
    return (
        groups.filter(col("n_compared") > 0)
        .withColumn("crude_pp", difference)
        .select(
            *by,
            "n_compared",
            "crude_pp",
            "adjusted_pp",
            (crude_sign * sign_with_tolerance(col("adjusted_pp")) < 0).alias(
                "sign_reversed"
            ),
            (crude_sign * col("sum_of_signs") == -col("n_compared")).alias(
                "every_band_opposed"
            ),
        )
    )


def mantel_haenszel(
    tables: DataFrame, controls: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the Mantel-Haenszel odds ratio, rate difference and test for each named set of control columns.

    ``tables`` must be stratified by all of those columns. Only strata with both channels are included; a control
    set with no such strata still gets a row, with null estimates.
    """
    keys = list(dict.fromkeys(key for cols in controls.values() for key in cols))
    grouping_sets = [
        struct(
            lit(name).alias("control"),
            *(when(lit(key in cols), col(key)).alias(key) for key in keys),
        )
        for name, cols in controls.items()
    ]
    a, b, c, d = table = get_contingency_table()
    strata = sum_by_group(
        tables.select(inline(array(*grouping_sets)), *CELLS), ["control", *keys], CELLS
    )
    strata = pad_missing_labels(
        strata.filter(table.has_both_groups), "control", list(controls)
    )

    n = table.n
    excess = F.sum(cross_product_difference(*table) / n)
    weight = table.exposed / n * table.unexposed
    variance = F.sum(weight * (table.positive / n) * table.negative / (n - 1))
    pooled = strata.groupBy("control").agg(
        count(a).alias("n_strata"),
        try_divide(F.sum(a / n * d), F.sum(b / n * c)).alias("odds_ratio"),
        try_divide(100 * excess, F.sum(weight)).alias("diff_pp"),
        try_divide(excess * excess, variance).alias("chi2"),
    )
    return pooled.withColumn("p", chi_square_sf(col("chi2")))


def decompose_difference(tables: DataFrame) -> DataFrame:
    """Decompose the overall rate difference into a rate effect and a composition effect per stratum.

    This is Kitagawa's decomposition over the strata with both channels: ``within_pp`` and ``mix_pp`` sum to the
    rate difference of those strata combined.
    """
    table = get_contingency_table()
    total = get_contingency_table("total.")
    comparable = tables.filter(table.has_both_groups)
    share_free = table.exposed / total.exposed
    share_paid = table.unexposed / total.unexposed
    rate_free = table.rate_exposed
    rate_paid = table.rate_unexposed
    components = {
        "share_free": share_free,
        "share_paid": share_paid,
        "rate_free": rate_free,
        "rate_paid": rate_paid,
        "within_pp": 50 * (share_free + share_paid) * (rate_free - rate_paid),
        "mix_pp": 50 * (share_free - share_paid) * (rate_free + rate_paid),
    }
    return (
        comparable.withColumn("total", grand_total(comparable, CELLS))
        .withColumns(components)
        .drop("total", *CELLS)
    )


def homogeneity_test(tables: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Woolf's test for homogeneity of odds ratios on each group where at least two bands have both channels."""
    table = get_contingency_table()
    group_window = Window.partitionBy(*by)
    effect, weight = col("effect"), col("weight")
    bands = (
        tables.filter(table.has_both_groups)
        .withColumns(
            {"effect": log_odds_ratio(*table), "weight": 1 / log_odds_variance(*table)}
        )
        .withColumn(
            "common",
            F.sum(weight * effect).over(group_window)
            / F.sum(weight).over(group_window),
        )
    )
    chi2 = F.sum(weight * F.pow(effect - col("common"), 2))
    groups = bands.groupBy(*by).agg(
        count("*").cast("int").alias("n_bands"),
        exp(F.max("common")).alias("odds_ratio"),
        _zero_if_negligible(chi2).alias("chi2"),
    )
    degrees_of_freedom = col("n_bands") - 1
    return groups.filter(degrees_of_freedom > 0).withColumn(
        "p", chi_square_sf(col("chi2"), degrees_of_freedom)
    )


def trend_test(
    band_counts: DataFrame, by: Sequence[str], labels: Sequence[str] = PLAYTIME_LABELS
) -> DataFrame:
    """Test each group's rates (``pos`` / ``n``) for a linear trend across bands and for departure from linearity.

    Pearson's ``chi2`` over the bands is split into the Cochran-Armitage ``trend_chi2``, for a rate that changes by
    ``slope_pp`` between consecutive ``labels``, and the nonlinear residual ``bend_chi2``. A small ``bend_p``
    indicates nonlinearity, such as a rate that rises and then falls. Every group gets a row; trend statistics are
    null with fewer than two bands, and nonlinearity statistics with fewer than three.
    """
    group_window = Window.partitionBy(*by)
    n, score, residual, rate = map(col, ["n", "step", "surplus", "rate"])
    bands = (
        band_counts.withColumn("step", array_position(lit(list(labels)), col("band")))
        .withColumn(
            "rate", F.sum("pos").over(group_window) / F.sum(n).over(group_window)
        )
        .withColumn(
            "step",
            score - F.sum(n * score).over(group_window) / F.sum(n).over(group_window),
        )
        .withColumn("surplus", col("pos") - n * rate)
    )
    slope = try_divide(F.sum(score * residual), F.sum(n * score * score))
    variance = F.max(rate * (1 - rate))
    groups = bands.groupBy(*by).agg(
        count("*").cast("int").alias("n_bands"),
        (100 * slope).alias("slope_pp"),
        when(
            count("*") > 1, try_divide(F.sum(residual * residual / n), variance)
        ).alias("chi2"),
        try_divide(slope * F.sum(score * residual), variance).alias("trend_chi2"),
    )
    p_values = {
        "trend_p": chi_square_sf(col("trend_chi2")),
        "bend_p": when(
            isnotnull("bend_chi2"), chi_square_sf(col("bend_chi2"), col("n_bands") - 2)
        ),
    }
    nonlinear_chi2 = when(
        col("n_bands") > 2, _zero_if_negligible(col("chi2") - col("trend_chi2"))
    )
    return groups.withColumn("bend_chi2", nonlinear_chi2).withColumns(p_values)


def leave_one_out(tables: DataFrame) -> DataFrame:
    """Return each stratum's size, the chi-square test excluding it, and the resulting shift in the rate difference."""
    table = get_contingency_table()
    total = get_contingency_table("total.")
    complements = tables.withColumn("total", grand_total(tables, CELLS)).withColumns(
        {"n": table.n, **total.minus(table)._asdict()}
    )
    return (
        with_chi2_test(complements)
        .withColumn("shift_pp", col("diff_pp") - rate_difference(*total))
        .drop("total", *CELLS)
    )


def fisher_test_sparse_strata(tables: DataFrame) -> DataFrame:
    """Return the testable strata that are too sparse for the chi-square approximation, with Fisher's exact ``p``."""
    table = get_contingency_table()
    min_margin_product = decimal_product(
        least(table.exposed, table.unexposed), least(table.positive, table.negative)
    )
    sparse_strata = tables.filter(
        (min_margin_product > 0) & (min_margin_product < MIN_EXPECTED_CELL * table.n)
    )
    return sparse_strata.withColumn("p", fisher_exact(*table))


def _zero_if_negligible(statistic: Column) -> Column:
    return when(statistic < _ZERO_TOLERANCE, 0.0).otherwise(statistic)
