"""Learn the playtime bands that best separate recommendation rates."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from thumbscale.functions.exact import integer_divide
from thumbscale.operators.ordering import (
    RunningAggregate,
    with_range_id,
    with_running_aggregates,
)
from thumbscale.operators.rates import count_outcomes
from thumbscale.session import checkpoint

MIN_BAND_SHARE = Fraction(2, 100)

# Number of quantile bins for candidate cut points. A band of the default minimum size spans 40 bins.
_GRID_STEPS = 2000

_SCHEMA = pa.schema(
    {
        "band_no": pa.int32(),
        "from_mins": pa.float64(),
        "to_mins": pa.float64(),
        "n": pa.int64(),
        "pos": pa.int64(),
    }
)

# A cut point in minutes, with the review and recommendation counts below it.
Cut = tuple[float | None, int, int]


def learn_bands(
    reviews: DataFrame, n_bands: int = 4, min_share: Fraction = MIN_BAND_SHARE
) -> DataFrame:
    """Find the bands that maximise between-band rate variance, each with at least ``min_share`` of the reviews.

    Spark computes exact cumulative counts below every distinct playtime. Dynamic programming then selects the best
    cut points from a few thousand quantile-spaced candidates. Returns an empty DataFrame if no valid bands exist.
    """
    counts_df = checkpoint(count_outcomes(reviews, ["mins"]))
    running_aggs = {
        "n_below": RunningAggregate(F.sum, col("n"), "before"),
        "pos_below": RunningAggregate(F.sum, col("pos"), "before"),
        "n_all": RunningAggregate(F.sum, col("n"), "whole"),
        "pos_all": RunningAggregate(F.sum, col("pos"), "whole"),
    }
    cumulative_df = with_running_aggregates(
        with_range_id(counts_df, "mins"), ["mins"], running_aggs
    ).fillna(0, ["n_below", "pos_below"])

    # A frequent playtime can span many bins, so the last playtime starting in each bin is also a candidate.
    cut = struct("mins", "n_below", "pos_below")
    quantile_bin = integer_divide(col("n_below") * _GRID_STEPS, col("n_all"))
    grid = (
        cumulative_df.groupBy(quantile_bin, "n_all", "pos_all")
        .agg(F.min(cut).alias("first"), F.max(cut).alias("last"))
        .collect()
    )

    best_cuts: list[Cut] = []
    if grid:
        final_cut = (None, grid[0]["n_all"], grid[0]["pos_all"])
        min_size = max(1, math.ceil(min_share * final_cut[1]))
        candidates = {tuple(row[edge]) for row in grid for edge in ("first", "last")}
        best_cuts = _find_optimal_cuts(
            [*sorted(candidates), final_cut], n_bands, min_size
        )
        if not best_cuts:
            candidates.update(
                _find_greedy_cuts(checkpoint(cumulative_df), n_bands, min_size)
            )
            best_cuts = _find_optimal_cuts(
                [*sorted(candidates), final_cut], n_bands, min_size
            )

    rows = [
        (
            band_no,
            lower[0] if band_no > 1 else 0.0,
            upper[0],
            upper[1] - lower[1],
            upper[2] - lower[2],
        )
        for band_no, (lower, upper) in enumerate(pairwise(best_cuts), start=1)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row, strict=True)) for row in rows], _SCHEMA
    )
    return reviews.sparkSession.createDataFrame(table).withColumn(
        "rate", col("pos") / col("n")
    )


def _find_greedy_cuts(
    cumulative_df: DataFrame, n_bands: int, min_size: int
) -> list[Cut]:
    """Find cuts that minimise the size of all but the last band. If that band is too small, no valid cuts exist."""
    cuts, min_n_below = [], min_size
    for _ in range(n_bands - 1):
        cut = (
            cumulative_df.filter(col("n_below") >= min_n_below)
            .orderBy("mins")
            .select("mins", "n_below", "pos_below")
            .first()
        )
        if cut is None:
            break
        cuts.append(tuple(cut))
        min_n_below = cut["n_below"] + min_size
    return cuts


def _find_optimal_cuts(candidates: list[Cut], n_bands: int, min_size: int) -> list[Cut]:
    """Return the optimal cuts for ``n_bands`` bands, including both endpoints, or an empty list if infeasible."""
    n, pos = np.array([candidate[1:] for candidate in candidates], dtype=float).T
    cum_residual = pos - n * pos[-1] / n[-1]
    best_scores = np.full((n_bands + 1, len(candidates)), -np.inf)
    best_scores[0, 0] = 0
    backpointers = np.zeros(best_scores.shape, dtype=int)
    for end, n_starts in enumerate(np.searchsorted(n, n - min_size, side="right")):
        if n_starts:
            scores = best_scores[:-1, :n_starts] + (
                cum_residual[end] - cum_residual[:n_starts]
            ) ** 2 / (n[end] - n[:n_starts])
            best_scores[1:, end], backpointers[1:, end] = scores.max(
                axis=1
            ), scores.argmax(axis=1)
    if best_scores[-1, -1] == -np.inf:
        return []
    path = [len(candidates) - 1]
    for bands_left in range(n_bands, 0, -1):
        path.append(backpointers[bands_left, path[-1]])
    return [candidates[index] for index in reversed(path)]
