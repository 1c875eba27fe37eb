"""Control for playtime at a finer granularity than bands, using each game's exact playtime distribution.

Reviews are pre-aggregated to one row per game and distinct playtime, then range-partitioned by minutes. This
prevents skew from popular games and common playtimes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, when

from thumbscale.functions.exact import integer_divide
from thumbscale.functions.statistics import CELLS, get_contingency_table
from thumbscale.operators.contingency import build_contingency_tables, with_chi2_test
from thumbscale.operators.ordering import (
    RunningAggregate,
    range_cuts,
    with_range_id,
    with_running_aggregates,
)
from thumbscale.operators.totals import sum_by_group
from thumbscale.session import checkpoint


def decile_tests(reviews: DataFrame) -> DataFrame:
    """Run a chi-square test per within-game playtime decile, pooled across games. Equal playtimes share a decile."""
    playtime_tables = with_range_id(
        checkpoint(build_contingency_tables(reviews, ["app_id", "mins"])), "mins"
    )
    n = get_contingency_table().n
    cumulative_counts = with_running_aggregates(
        playtime_tables,
        ["mins"],
        {
            "at_most": RunningAggregate(F.sum, n),
            "in_game": RunningAggregate(F.sum, n, "whole"),
        },
        by=["app_id"],
    )
    decile = 1 + integer_divide(10 * (col("at_most") - n), col("in_game")).cast("int")
    return with_chi2_test(
        sum_by_group(cumulative_counts, [decile.alias("decile")], CELLS)
    )


def channel_balance(reviews: DataFrame) -> DataFrame:
    """Compare free and paid playtime distributions for each game with both channels, and overall (null ``app_id``).

    Returns exact medians, the Kolmogorov-Smirnov distance ``max_gap``, and ``free_longer``, the probability that a
    free review has more playtime than a paid one (ties count as half). Pairs are counted from ranks, without a join.
    """
    is_free = col("received_for_free")
    per_game = checkpoint(
        reviews.groupBy("app_id", "mins").agg(
            count_if(is_free).alias("free"), count_if(~is_free).alias("paid")
        )
    )
    counts = per_game.unionByName(
        sum_by_group(per_game, ["mins"], ["free", "paid"]), allowMissingColumns=True
    )
    aggregates = {}
    for channel in ("free", "paid"):
        aggregates[f"{channel}_at_most"] = RunningAggregate(F.sum, col(channel))
        aggregates[f"n_{channel}"] = RunningAggregate(F.sum, col(channel), "whole")
    cumulative_counts = with_running_aggregates(
        with_range_id(counts, "mins", range_cuts(per_game, "mins")),
        ["mins"],
        aggregates,
        by=["app_id"],
    )

    def median(channel: str) -> Column:
        doubled_rank = 2 * col(f"{channel}_at_most")
        n = col(f"n_{channel}")
        lower = F.min(when(doubled_rank >= n, col("mins")))
        upper = F.min(when(doubled_rank > n, col("mins")))
        return (lower / 2 + upper / 2).alias(f"median_{channel}")

    n_free, n_paid = col("n_free"), col("n_paid")
    mann_whitney_term = col("free") * (col("paid_at_most") - col("paid") / 2)
    return (
        cumulative_counts.filter((n_free > 0) & (n_paid > 0))
        .groupBy("app_id", "n_free", "n_paid")
        .agg(
            median("free"),
            median("paid"),
            F.max(
                F.abs(col("free_at_most") / n_free - col("paid_at_most") / n_paid)
            ).alias("max_gap"),
            (F.sum(mann_whitney_term) / (n_free.cast("double") * n_paid)).alias(
                "free_longer"
            ),
        )
    )


def nearest_paid_review(reviews: DataFrame) -> DataFrame:
    """Match each free review to the paid review of the same game with the nearest playtime.

    Ties are broken by lower playtime, then lower ``seq``. ``rec_diff`` is the free review's outcome minus its
    match's. Only the preceding and following paid reviews in playtime order can be nearest, so no other pairs are
    compared.
    """
    is_free = col("received_for_free")
    mins = col("mins")
    # Keep all free reviews. Deduplicate paid reviews by game and playtime, since only the lowest seq can match.
    deduplicated = checkpoint(
        reviews.groupBy(
            "app_id", mins, is_free, when(is_free, col("seq")).alias("free_seq")
        )
        .agg(F.min("seq").alias("seq"), min_by("rec", "seq").alias("rec"))
        .drop("free_seq")
    )
    paid_review = when(~is_free, struct(mins, "seq", "rec"))
    neighbours = with_running_aggregates(
        with_range_id(deduplicated, "mins", spread_ties_by=["seq"]),
        ["mins", "seq"],
        {
            "below": RunningAggregate(F.max, paid_review),
            "above": RunningAggregate(F.min, paid_review, "onward"),
        },
        by=["app_id"],
    )
    below, above = col("below"), col("above")
    match = when(
        below.isNull() | (above["mins"] - mins < mins - below["mins"]), above
    ).otherwise(below)
    return neighbours.filter(is_free).select(
        "seq",
        "app_id",
        match["seq"].alias("match_seq"),
        F.abs(match["mins"] - mins).alias("gap_mins"),
        (col("rec") - match["rec"]).alias("rec_diff"),
    )
