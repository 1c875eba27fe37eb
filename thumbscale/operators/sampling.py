"""Deterministic random sampling of cleaned reviews.

Rows are selected by hashing the seed and ``seq`` instead of using a random number generator, so samples are
independent of partitioning and stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from thumbscale.functions.statistics import get_contingency_table, rate_difference
from thumbscale.operators.contingency import build_contingency_tables
from thumbscale.operators.ordering import choose_range_count
from thumbscale.operators.totals import pad_missing_labels
from thumbscale.session import broadcast_if_small, checkpoint

SAMPLE_PERCENTAGES = (2, 10, 20)


def sample_differences(
    reviews: DataFrame,
    percentages: Sequence[int] = SAMPLE_PERCENTAGES,
    n_draws: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Compute the rate difference in ``n_draws`` independent Bernoulli samples per percentage, in a single scan."""
    draws = [
        (percentage, draw)
        for percentage in percentages
        for draw in range(1, n_draws + 1)
    ]
    # Use one aggregate per draw to avoid exploding rows. The hash is uniform over the bigint range.
    count_exprs = [
        expr(
            f"named_struct('pct', {percentage:d}, 'draw', {draw}, 'n', "
            f"sum(int(xxhash64(ticket, {draw_index}) <= {2**64 * percentage // 100 - 2**63 - 1}L)))"
        )
        for draw_index, (percentage, draw) in enumerate(draws)
    ]
    hashed_reviews = reviews.select(
        "received_for_free", "rec", xxhash64(lit(seed), "seq").alias("ticket")
    )
    sample_counts = (
        pad_missing_labels(hashed_reviews, "received_for_free", [True, False])
        .groupBy("received_for_free", "rec")
        .agg(array(*count_exprs).alias("draws"))
        .select("received_for_free", "rec", inline("draws"))
    )
    table = get_contingency_table()
    return build_contingency_tables(sample_counts, ["pct", "draw"], weight="n").select(
        "pct",
        "draw",
        table.exposed.alias("n_free"),
        table.unexposed.alias("n_paid"),
        rate_difference(*table).alias("diff_pp"),
    )


def balanced_sample(
    reviews: DataFrame, strata: Sequence[str], seed: int = 0
) -> DataFrame:
    """Downsample the larger channel in each stratum, without replacement, to the size of the smaller channel.

    ``draw_no`` numbers each channel's rows from 1. The rows with the lowest seeded hashes are selected. Rows are
    counted in buckets by hash range, and only buckets within the quota are sorted, each independently, so a large
    stratum does not cause skew. The sample does not depend on the number of buckets.
    """
    row_hash = xxhash64(lit(seed), "seq")
    bucketed = reviews.withColumn(
        "lot", shiftright(row_hash, 64 - (choose_range_count(reviews) - 1).bit_length())
    )
    bucket_keys = [*strata, "received_for_free", "lot"]

    stratum_window = Window.partitionBy(*strata)
    is_free = col("received_for_free")
    size = col("count")
    channel_sizes = [
        F.sum(when(channel, size).otherwise(0)).over(stratum_window)
        for channel in (is_free, ~is_free)
    ]
    bucket_offset = (
        F.sum(size).over(Window.partitionBy(*strata, is_free).orderBy("lot")) - size
    )
    selected_buckets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumn("quota", least(*channel_sizes))
        .select(*bucket_keys, "quota", bucket_offset.alias("drawn_before"))
        .filter(col("drawn_before") < col("quota"))
    )
    position_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(row_hash, "seq")
    )
    return (
        bucketed.join(broadcast_if_small(checkpoint(selected_buckets)), bucket_keys)
        .withColumn("draw_no", col("drawn_before") + position_in_bucket)
        .filter(col("draw_no") <= col("quota"))
        .drop("lot", "quota", "drawn_before")
    )
