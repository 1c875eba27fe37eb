"""Approximate aggregates from mergeable sketches. Each group is sketched once; totals merge the groups' sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
)

from thumbscale.functions.parsing import format_flag
from thumbscale.spec import ALL

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Rank error below 0.15% with 99% confidence, well within the 0.5% tolerance.
_QUANTILE_SKETCH_SIZE = 2048

# Standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15


def playtime_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate playtime percentiles per game and channel, and per channel across all games (null ``app_id``).

    Each estimate is a playtime observed in the group, within 0.5% of the exact rank.
    """
    group_sketches = reviews.groupBy("app_id", "received_for_free").agg(
        kll_sketch_agg_double("mins", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    sketches_with_totals = (
        group_sketches.withColumn("app_id", explode(array("app_id", lit(None))))
        .groupBy("app_id", "received_for_free")
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return sketches_with_totals.select(
        "app_id",
        "received_for_free",
        kll_sketch_get_n_double("sketch").alias("n"),
        explode(map_from_arrays(lit(list(percentiles)), quantiles)).alias(
            "pct", "mins"
        ),
    ).select("app_id", "received_for_free", "pct", "n", "mins")


def distinct_authors(reviews: DataFrame) -> DataFrame:
    """Return exact review counts and approximate distinct author counts per band and channel, with all subtotals."""
    dimensions = ["band", "received_for_free"]
    group_sketches = reviews.groupBy(
        "band", format_flag("received_for_free").alias("received_for_free")
    ).agg(
        count("*").alias("n"),
        hll_sketch_agg("author_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return (
        group_sketches.cube(*dimensions)
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_authors"),
        )
        .fillna(ALL, dimensions)
    )
