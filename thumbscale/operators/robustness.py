"""Robustness checks for the effect: correlated reviews, author leniency and misclassification of the free-copy flag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    explode,
    expm1,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    nullifzero,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from thumbscale.functions.exact import cross_product_difference, integer_divide
from thumbscale.functions.statistics import (
    CELLS,
    Z_95,
    get_contingency_table,
    kappa,
    rate_difference,
)
from thumbscale.operators.contingency import build_contingency_tables, with_difference
from thumbscale.operators.totals import grand_total, with_subtotals

DISCLOSED_PERCENTAGES = (100, 90, 80, 70, 60, 50)
EQUIVALENCE_MARGIN_PP = 1.0

# Standard normal critical value for a one-sided test at the 5% level.
_Z_ONE_SIDED = 1.645


def within_author_difference(reviews: DataFrame) -> DataFrame:
    """Summarise the paired rate differences of authors with both channels in one row, weighting authors equally."""
    author_tables = build_contingency_tables(
        reviews.filter(isnotnull("author_id")), ["author_id"]
    )
    difference = col("diff_pp")
    return with_difference(
        author_tables.filter(get_contingency_table().has_both_groups)
    ).agg(
        F.count("*").alias("n_authors"),
        count_if(difference > 0).alias("n_higher"),
        count_if(difference < 0).alias("n_lower"),
        count_if(difference == 0).alias("n_equal"),
        avg(difference).alias("mean_diff_pp"),
        try_divide(stddev_samp(difference), sqrt(F.count("*"))).alias("se_pp"),
    )


def clustered_errors(
    reviews: DataFrame, cluster_cols: Mapping[str, str | None]
) -> DataFrame:
    """Compute the rate difference, cluster-robust standard error and 95% interval for each ``{label: id column}``.

    Rows with a null id are treated as singleton clusters, as are all rows when the column is ``None``. The result
    is empty if either channel has no reviews.
    """
    ids = array(*(col(name) if name else lit(None) for name in cluster_cols.values()))
    memberships = explode(map_from_arrays(lit(list(cluster_cols)), ids)).alias(
        "clustered_by", "cluster"
    )
    clusters = build_contingency_tables(
        reviews.select(memberships, "received_for_free", "rec"),
        ["clustered_by", "cluster"],
    )
    # Each clustering counts every row once, so divide the grand total by the number of clusterings.
    clusters = clusters.withColumn("all", grand_total(clusters, CELLS)).withColumns(
        {
            f"total_{name}": integer_divide(col(f"all.{name}"), lit(len(cluster_cols)))
            for name in CELLS
        }
    )

    a, b, c, d = table = get_contingency_table()
    total = get_contingency_table("total_")
    free_scale = F.pow(total.exposed, -2)
    paid_scale = F.pow(total.unexposed, -2)
    # A row's score is (outcome - channel rate) / channel size, negated for paid reviews.
    free_score = cross_product_difference(a, b, total.a, total.b) * free_scale
    score = free_score - cross_product_difference(c, d, total.c, total.d) * paid_scale
    row_scores = (
        total.b * free_scale,
        total.a * free_scale,
        total.d * paid_scale,
        total.c * paid_scale,
    )
    row_sum_of_squares = sum(
        count * F.pow(row_score, 2)
        for count, row_score in zip(table, row_scores, strict=True)
    )
    is_unclustered = isnull("cluster")
    estimates = clusters.groupBy("clustered_by").agg(
        F.sum(when(is_unclustered, table.n).otherwise(1)).alias("n_clusters"),
        rate_difference(*map(F.sum, CELLS)).alias("diff_pp"),
        (
            100
            * sqrt(
                F.sum(
                    when(is_unclustered, row_sum_of_squares).otherwise(F.pow(score, 2))
                )
            )
        ).alias("se_pp"),
    )
    difference = col("diff_pp")
    margin = Z_95 * col("se_pp")
    return estimates.filter(difference.isNotNull()).withColumns(
        {"low_pp": difference - margin, "high_pp": difference + margin}
    )


def external_key_agreement(reviews: DataFrame) -> DataFrame:
    """Measure how well an external key predicts a free copy, per game and overall (null ``app_id``)."""
    games = build_contingency_tables(
        reviews.filter(isnotnull("store_purchase")),
        ["app_id"],
        outcome=~col("store_purchase"),
    )
    table = get_contingency_table()
    return with_subtotals(games, ["app_id"], CELLS, label=None).select(
        "app_id",
        table.a.alias("free_key"),
        table.b.alias("free_store"),
        table.c.alias("paid_key"),
        table.d.alias("paid_store"),
        try_divide(table.a, table.positive).alias("key_precision"),
        table.rate_exposed.alias("key_recall"),
        kappa(*table).alias("kappa"),
    )


def underreporting(
    tables: DataFrame, disclosed_percentages: Sequence[int] = DISCLOSED_PERCENTAGES
) -> DataFrame:
    """Correct each table's rate difference for undisclosed free copies, at each assumed disclosure percentage.

    Disclosure is assumed to be independent of the outcome. Undisclosed free copies are subtracted from the paid
    cells, and the difference is null if either cell would become negative.
    """
    a, b, c, d = table = get_contingency_table()
    disclosed_pct = col("disclosed_pct")
    undisclosed_pct = 100 - disclosed_pct
    # Scale both cells by the percentage to keep them integers without changing their rate.
    corrected_paid = (
        disclosed_pct * c - undisclosed_pct * a,
        disclosed_pct * d - undisclosed_pct * b,
    )
    corrected_cols = {
        "hidden_free": undisclosed_pct * table.exposed / disclosed_pct,
        "diff_pp": when(
            least(*corrected_paid) >= 0, rate_difference(a, b, *corrected_paid)
        ),
    }
    return (
        tables.withColumn("disclosed_pct", explode(lit(list(disclosed_percentages))))
        .withColumns(corrected_cols)
        .drop(*CELLS)
    )


def with_equivalence(
    tables: DataFrame, margin_pp: float = EQUIVALENCE_MARGIN_PP
) -> DataFrame:
    """Add an ``equivalent`` flag that tests whether each table's two rates differ by less than ``margin_pp``.

    A non-significant difference does not establish equivalence, since the test may be underpowered. Two one-sided
    tests (TOST) at the 5% level establish it for every margin above ``least_margin_pp``.
    """
    table = get_contingency_table()
    rates_and_sizes = (
        (table.rate_exposed, table.exposed),
        (table.rate_unexposed, table.unexposed),
    )
    standard_error = 100 * sqrt(
        sum(try_divide(rate * (1 - rate), size) for rate, size in rates_and_sizes)
    )
    return (
        with_difference(tables)
        .withColumn("se_pp", nullifzero(standard_error))
        .withColumn("least_margin_pp", F.abs("diff_pp") + _Z_ONE_SIDED * col("se_pp"))
        .withColumn("equivalent", col("least_margin_pp") < margin_pp)
    )


def with_e_values(tables: DataFrame) -> DataFrame:
    """Add E-values, which measure the sensitivity of each table's effect to unmeasured confounding.

    The E-value (VanderWeele and Ding, 2017) is the minimum risk ratio a confounder would need with both the channel
    and the outcome to explain away the effect. ``e_value_of_interval`` is the minimum needed for the 95% confidence
    interval to include no effect.
    """

    def e_value(log_ratio: Column) -> Column:
        return exp(log_ratio) + sqrt(exp(log_ratio) * expm1(log_ratio))

    table = get_contingency_table()
    abs_log_ratio = F.abs(log("risk_ratio"))
    variance = try_divide(1 - table.rate_exposed, table.a) + try_divide(
        1 - table.rate_unexposed, table.c
    )
    ci_lower = abs_log_ratio - Z_95 * sqrt(variance)
    return tables.withColumn(
        "risk_ratio", try_divide(table.rate_exposed, table.rate_unexposed)
    ).withColumns(
        {
            "e_value": e_value(abs_log_ratio),
            "e_value_of_interval": when(ci_lower < 0, 1.0).otherwise(e_value(ci_lower)),
        }
    )
