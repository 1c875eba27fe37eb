"""Break down the effect in clean reviews by game, month, launch phase, genre or any combination of attributes.

Reviews are always aggregated before joining to the catalog, so popular games do not skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_count,
    col,
    count,
    datediff,
    explode_outer,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    lower,
    month,
    row_number,
    stack,
    to_date,
    transform,
    trunc,
    try_divide,
    when,
    year,
)

from thumbscale.functions.exact import cross_product_difference
from thumbscale.functions.statistics import (
    CELLS,
    get_contingency_table,
    chi_square,
    phi,
    rate_difference,
)
from thumbscale.operators.contingency import (
    build_contingency_tables,
    with_difference,
    with_chi2_test,
)
from thumbscale.operators.multiplicity import with_bonferroni
from thumbscale.operators.totals import sum_by_group, grand_total, build_sum_exprs

UNKNOWN = "unknown"
LAUNCH_DAYS = 30


def month_written() -> Column:
    """Return ``month_start``, the review's creation date truncated to the month."""
    return trunc(to_date("created_at"), "month").alias("month_start")


def by_game(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Run a chi-square test per game, adding its catalog name and a Bonferroni-corrected ``significant`` flag."""
    tests = with_bonferroni(
        with_chi2_test(build_contingency_tables(reviews, ["app_id"]))
    )
    joined = tests.join(games.select("app_id", "app_name"), "app_id", "left")
    return joined.select("app_id", "app_name", *tests.columns[1:])


def by_month(reviews: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute the monthly, trailing and cumulative rate differences by calendar month."""
    monthly_tables = build_contingency_tables(
        reviews.filter(isnotnull("created_at")), [month_written()]
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    month_window = Window.orderBy(year("month_start") * 12 + month("month_start"))

    def compute_rolling_difference(start: int) -> Column:
        frame = month_window.rangeBetween(start, Window.currentRow)
        return rate_difference(*(F.sum(name).over(frame) for name in CELLS))

    return with_difference(monthly_tables).withColumns(
        {
            "trailing_diff_pp": compute_rolling_difference(1 - trailing_months),
            "cumulative_diff_pp": compute_rolling_difference(Window.unboundedPreceding),
        }
    )


def by_launch_phase(
    reviews: DataFrame, games: DataFrame, launch_days: int = LAUNCH_DAYS
) -> DataFrame:
    """Compute the free-copy share and effect per launch phase: ``before``, ``launch``, ``later`` or ``unknown``."""
    daily_tables = build_contingency_tables(
        reviews, ["app_id", to_date("created_at").alias("day")]
    )
    age = datediff("day", "release_date")
    phase = (
        when(age.isNull(), UNKNOWN)
        .when(age < 0, "before")
        .when(age < launch_days, "launch")
        .otherwise("later")
    )
    phase_tables = sum_by_group(
        daily_tables.join(games, "app_id", "left"), [phase.alias("phase")], CELLS
    )
    table = get_contingency_table()
    return with_chi2_test(
        phase_tables.withColumn("free_share", table.exposed / table.n)
    )


def by_genre(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Run a chi-square test per genre (case-insensitive). A review counts once in each of its game's genres."""
    genres = array_distinct(transform(array_compact("genres"), lower))
    per_genre = (
        build_contingency_tables(reviews, ["app_id"])
        .join(games, "app_id", "left")
        .select(explode_outer(genres).alias("genre"), *CELLS)
        .fillna({"genre": UNKNOWN})
    )
    return with_chi2_test(
        per_genre.groupBy("genre").agg(
            count("*").alias("n_games"), *build_sum_exprs(CELLS)
        )
    )


def strongest_subgroups(
    reviews: DataFrame, attributes: Sequence[str], top_n: int = 50, max_depth: int = 2
) -> DataFrame:
    """Return the ``top_n`` subgroups by chi-square, each defined by up to ``max_depth`` non-null attribute values.

    Attributes outside a subgroup's grouping set are null. Statistics are rounded to six decimals for ranking, and
    ties are broken by the attribute values.
    """
    grouping_sets = [
        list(keys)
        for size in range(1, max_depth + 1)
        for keys in combinations(attributes, size)
    ]
    subgroups = (
        build_contingency_tables(reviews, attributes)
        .groupingSets(grouping_sets, *attributes)
        .agg(bit_count(grouping_id()).alias("n_unfixed"), *build_sum_exprs(CELLS))
        .filter(
            sum(isnull(name).cast("int") for name in attributes) == col("n_unfixed")
        )
        .drop("n_unfixed")
    )
    tests = (
        with_difference(subgroups)
        .withColumn("chi2", chi_square(*get_contingency_table()))
        .filter(isnotnull("chi2"))
    )
    order = [F.round("chi2", 6).desc(), *attributes]
    return (
        tests.orderBy(*order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def attribute_association(
    reviews: DataFrame, attributes: Mapping[str, str]
) -> DataFrame:
    """Measure the association of each attribute, given as ``{label: column}``, with the outcome and the channel.

    Returns Pearson's chi-square statistic and Cramer's V for each attribute and binary target. Null is treated as
    a level. An attribute associated with both targets is a potential confounder.
    """
    base_tables = build_contingency_tables(reviews, list(attributes.values()))
    values = [
        col(name).cast("string").alias(label) for label, name in attributes.items()
    ]
    levels = sum_by_group(
        base_tables.unpivot(list(CELLS), values, "attribute", "level"),
        ["attribute", "level"],
        CELLS,
    )

    level = get_contingency_table()
    total = get_contingency_table("total.")

    def build_chi2_term(
        n_true: Column, n_false: Column, total_true: Column, total_false: Column
    ) -> Column:
        deviation = cross_product_difference(n_true, n_false, total_true, total_false)
        return try_divide(
            F.pow(deviation, 2), level.n.cast("double") * total_true * total_false
        )

    terms = stack(
        lit(2),
        lit("recommended"),
        build_chi2_term(level.positive, level.negative, total.positive, total.negative),
        lit("received_for_free"),
        build_chi2_term(level.exposed, level.unexposed, total.exposed, total.unexposed),
    )
    chi2 = when(count("*") > 1, F.sum("term"))
    return (
        levels.withColumn("total", grand_total(base_tables, CELLS))
        .select("attribute", terms.alias("target", "term"), level.n.alias("n"))
        .groupBy("attribute", "target")
        .agg(
            count("*").alias("n_levels"),
            chi2.alias("chi2"),
            phi(chi2, F.sum("n")).alias("cramers_v"),
        )
    )
