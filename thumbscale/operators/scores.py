"""Compute each game's store score (its percentage of positive reviews) with and without free copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from thumbscale.functions.exact import fraction_sort_key
from thumbscale.functions.statistics import get_contingency_table
from thumbscale.operators.lookup import join_group_values
from thumbscale.operators.ordering import (
    RunningAggregate,
    with_range_id,
    with_running_aggregates,
)
from thumbscale.session import checkpoint

SCORE_COLUMNS = ("app_id", "n", "n_free", "shown_score", "paid_score")


def with_scores(games: DataFrame) -> DataFrame:
    """Add review counts and both scores to each game's 2x2 table. ``paid_score`` is null without paid reviews."""
    table = get_contingency_table()
    return games.withColumns(
        {
            "n": table.n,
            "n_free": table.exposed,
            "shown_score": try_divide(100 * table.positive, table.n),
            "paid_score": try_divide(100 * table.c, table.unexposed),
        }
    )


def score_inflation(games: DataFrame) -> DataFrame:
    """Return both scores, their difference and the rank by each score for every game with paid reviews.

    Scores are compared as exact fractions, and ties share a rank.
    """

    def build_entry(ranking: str, positive: Column, n: Column) -> Column:
        sort_key = fraction_sort_key(positive, n)
        return struct(
            lit(ranking).alias("chart"),
            (positive / n).alias("share"),
            sort_key.alias("key"),
        )

    table = get_contingency_table()
    entry_array = array(
        build_entry("shown", table.positive, table.n),
        build_entry("paid", table.c, table.unexposed),
    )
    entries = checkpoint(
        with_scores(games.filter(table.unexposed > 0)).select(
            *SCORE_COLUMNS, inline(entry_array)
        )
    )

    # Rank distinct scores to avoid skew from the many games tied at 100%.
    scores = entries.groupBy("chart", "share", "key").agg(count("*").alias("n_tied"))
    at_or_above = RunningAggregate(F.sum, col("n_tied"), "onward")
    ranks = with_running_aggregates(
        with_range_id(scores, "share"),
        ["key"],
        {"at_or_above": at_or_above},
        by=["chart"],
    )

    def build_rank_expr(ranking: str) -> Column:
        rank = col("at_or_above") - col("n_tied") + 1
        return F.max(when(col("chart") == ranking, rank)).alias(f"{ranking}_rank")

    inflation = (col("shown_score") - col("paid_score")).alias("inflation_pp")
    ranked = join_group_values(
        entries, checkpoint(ranks.drop("share")), ["chart", "key"], "n_tied"
    )
    return ranked.groupBy(*SCORE_COLUMNS, inflation).agg(
        build_rank_expr("shown"), build_rank_expr("paid")
    )
