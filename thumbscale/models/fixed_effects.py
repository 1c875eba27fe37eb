"""Estimate the effect of a free copy, controlling for game, author and playtime band fixed effects.

By the Frisch-Waugh-Lovell theorem, this is the slope of the outcome (recommendation) on the treatment (free copy)
after partialling out the fixed effects. There are too many authors to fit as parameters, so their effects are
absorbed exactly by demeaning. Game and band effects are then solved by conjugate gradients. The reviews are
materialized once, grouped by author, and each pass scans them to update only those coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    lit,
    size,
    struct,
    zeroifnull,
)

from thumbscale.session import MAX_BROADCAST_ROWS, materialize_as_parquet

MAX_PASSES = 10_000

# The fit has converged when the residual game and band means explain less than this fraction of the variation.
_CONVERGENCE_TOLERANCE = 1e-14

# Minimum fraction of treatment variation that must remain for the effect to be identified.
_MIN_RESIDUAL_VARIATION = 1e-9


def fixed_effects_difference(reviews: DataFrame) -> DataFrame:
    """Return one row with review, game and author counts and the OLS ``effect_pp`` (null if not identified)."""
    groups_df = materialize_as_parquet(
        reviews.filter(isnotnull("author_id"))
        .groupBy(
            "author_id",
            "app_id",
            "band",
            col("received_for_free").cast("int").alias("free"),
            "rec",
        )
        .agg(count("*").alias("n")),
        "author-groups",
    )
    n, n_games, n_authors, bands = groups_df.agg(
        zeroifnull(F.sum("n")),
        count_distinct("app_id"),
        count_distinct("author_id"),
        collect_set("band"),
    ).first()
    if n_games > MAX_BROADCAST_ROWS:
        raise ValueError(
            f"every task needs the coefficients of all games, and {n_games} are too many"
        )
    # An author has at most four groups per game and band. Single-group authors contribute nothing after demeaning.
    band_idx = array_position(lit(bands).cast("array<string>"), col("band")) - 1
    authors_df = groups_df.groupBy("author_id").agg(
        collect_list(
            struct("app_id", band_idx.alias("band"), "free", "rec", "n")
        ).alias("groups")
    )
    authors_df = materialize_as_parquet(
        authors_df.filter(size("groups") > 1).select("groups"), "authors"
    )
    game_ids = np.sort(
        groups_df.select("app_id").distinct().toArrow()["app_id"].to_numpy()
    )

    slope = pa.array(
        [_estimate_slope(authors_df, game_ids, n_games + len(bands))], pa.float64()
    )
    result = pa.table(
        {"n": [n], "n_games": [n_games], "n_authors": [n_authors], "effect_pp": slope}
    )
    return reviews.sparkSession.createDataFrame(result).withColumn(
        "effect_pp", 100 * col("effect_pp")
    )


def _estimate_slope(
    authors_df: DataFrame, game_ids: np.ndarray, n_levels: int
) -> float | None:
    """Regress treatment and outcome on games and bands together, and return the residual-on-residual slope."""
    initial_products = _compute_cross_products(
        authors_df, game_ids, np.vstack([np.zeros((n_levels, 2)), np.eye(2)])
    )
    rhs = initial_products[:-2, :2]
    products = initial_products[-2:, :2]
    level_sizes = np.maximum(initial_products[:-2, 2:], 1)

    coefficients = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    residual = rhs
    prev_norm_sq = np.ones(2)
    for _ in range(MAX_PASSES):
        residual_means = residual / level_sizes
        norm_sq = np.sum(residual * residual_means, axis=0)
        unconverged = norm_sq > _CONVERGENCE_TOLERANCE * np.maximum(
            np.diag(products), 1
        )
        if not unconverged.any():
            residual_products = (
                products - rhs.T @ coefficients - coefficients.T @ residual
            )
            return (
                float(residual_products[0, 1] / residual_products[0, 0])
                if residual_products[0, 0]
                > _MIN_RESIDUAL_VARIATION * max(products[0, 0], 1)
                else None
            )
        direction = residual_means + direction * np.divide(
            norm_sq, prev_norm_sq, out=np.zeros(2), where=unconverged
        )
        matvec = _compute_cross_products(
            authors_df, game_ids, np.vstack([direction, np.zeros((2, 2))])
        )[:-2, :2]
        step_size = np.divide(
            norm_sq,
            np.sum(direction * matvec, axis=0),
            out=np.zeros(2),
            where=unconverged,
        )
        coefficients = coefficients + step_size * direction
        residual = residual - step_size * matvec
        prev_norm_sq = norm_sq
    raise ArithmeticError(f"the fixed effects did not converge in {MAX_PASSES} passes")


def _compute_cross_products(
    authors_df: DataFrame, game_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute author-demeaned cross products in one pass, in time linear in the number of groups.

    ``weights`` defines two linear combinations of the game, band, treatment and outcome indicators. The result has
    one row per indicator, holding its cross products with both demeaned combinations and its total count.
    """
    shared = authors_df.sparkSession.sparkContext.broadcast((game_ids, weights))
    schema = "indicator long, first double, second double, n double"
    partial_sums_df = authors_df.mapInArrow(
        partial(_compute_partition_cross_products, shared=shared), schema
    )
    totals = partial_sums_df.groupBy("indicator").sum("first", "second", "n").toArrow()
    shared.destroy()
    products = np.zeros((len(weights), 3))
    products[totals["indicator"].to_numpy()] = np.column_stack(totals.columns[1:])
    return products


def _compute_partition_cross_products(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    game_ids, weights = shared.value
    totals = np.zeros((len(weights), 3))
    for batch in filter(len, batches):
        n_groups = batch["groups"].value_lengths().to_numpy()
        app_id, band_idx, free, rec, n = (
            field.to_numpy() for field in batch["groups"].flatten().flatten()
        )
        game_idx = np.searchsorted(game_ids, app_id)
        band_idx = len(game_ids) + band_idx
        flags = np.column_stack([free, rec])
        n = n[:, None]
        values = weights[game_idx] + weights[band_idx] + flags @ weights[-2:]
        author_offsets = np.cumsum(n_groups) - n_groups
        author_means = np.add.reduceat(n * values, author_offsets) / np.add.reduceat(
            n, author_offsets
        )
        terms = np.hstack([n * (values - np.repeat(author_means, n_groups, axis=0)), n])
        np.add.at(totals, game_idx, terms)
        np.add.at(totals, band_idx, terms)
        totals[-2:] += flags.T @ terms
    observed_idx = np.flatnonzero(totals[:, 2])
    yield pa.record_batch(
        [observed_idx, *totals[observed_idx].T], ["indicator", "x", "y", "n"]
    )
