"""Inference without asymptotic approximations: an author-level bootstrap and a stratified permutation test.

Spark aggregates the reviews to counts first, so NumPy never processes individual reviews.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    isnotnull,
    lit,
    shiftrightunsigned,
    sort_array,
    stddev_samp,
    when,
    xxhash64,
)

from thumbscale.functions.statistics import CELLS, get_contingency_table
from thumbscale.operators.contingency import cell_conditions, with_difference
from thumbscale.operators.totals import build_sum_exprs, with_subtotals
from thumbscale.spec import PLAYTIME_LABELS

# Truncate the hypergeometric distribution this many standard deviations (plus this many counts) from its mean.
# Probabilities beyond that are below 1e-20, too small to affect a double-precision sum.
_REACH_DEVIATIONS, _REACH_COUNTS = 10, 40


def bootstrap_authors(
    reviews: DataFrame,
    n_resamples: int = 200,
    bands: Sequence[str] = PLAYTIME_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Compute the rate difference per band and overall, with a bootstrap standard error clustered by author.

    A Poisson bootstrap gives each author a Poisson(1) weight per resample. Authors with the same profile (their
    counts in every cell) are interchangeable, so ``m`` of them share one Poisson(m) weight. Most authors write only
    a few reviews, so there are far fewer profiles to sample than authors.
    """
    profile = array(
        *(
            F.count(when((col("band") == band) & in_cell, 1))
            for band in bands
            for in_cell in cell_conditions()
        )
    )
    profiles = (
        reviews.filter(isnotnull("author_id"))
        .groupBy("author_id")
        .agg(profile.alias("profile"))
        .groupBy("profile")
        .agg(F.count("*").alias("n_authors"))
        .withColumn("seed", shiftrightunsigned(xxhash64(lit(seed), "profile"), 1))
    )
    partial_tables = profiles.mapInArrow(
        partial(_resample_profiles, n_resamples=n_resamples, bands=list(bands)),
        "resample bigint, band string, a bigint, b bigint, c bigint, d bigint",
    )
    is_original = col("resample") == 0
    difference = col("diff_pp")
    return (
        with_difference(with_subtotals(partial_tables, ["band"], CELLS))
        # Sum each band's resamples in a fixed order so that floating-point results are reproducible.
        .repartition("band")
        .sortWithinPartitions("band", "resample")
        .groupBy("band")
        .agg(
            F.max(when(is_original, difference)).alias("diff_pp"),
            stddev_samp(when(~is_original, difference)).alias("se_pp"),
        )
        .filter(difference.isNotNull())
    )


def _resample_profiles(
    batches: Iterator[pa.RecordBatch], n_resamples: int, bands: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial cell counts per resample and band for each batch of profiles. Resample 0 is the original data."""
    for batch in batches:
        n_authors = batch["n_authors"].to_numpy()
        profiles = (
            batch["profile"].flatten().to_numpy().reshape(-1, len(bands) * len(CELLS))
        )
        poisson_draws = [
            np.random.default_rng(seed).poisson(mean, n_resamples)
            for seed, mean in zip(batch["seed"].to_pylist(), n_authors, strict=True)
        ]
        weights = np.column_stack(
            [n_authors, np.reshape(poisson_draws, (-1, n_resamples))]
        )
        tables = (weights.T @ profiles).reshape(-1, len(CELLS))
        resample_ids = np.repeat(np.arange(n_resamples + 1), len(bands))
        yield pa.record_batch(
            [resample_ids, bands * (n_resamples + 1), *tables.T],
            ["resample", "band", *CELLS],
        )


def permutation_test(tables: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a one-sided permutation test for excess positive free reviews on each group of strata with both channels.

    ``p`` is the probability of at least the ``observed`` count if channel labels were permuted within each stratum.
    No permutations are generated: each stratum's count is hypergeometric, and convolving those distributions gives
    the distribution of the sum. Each group should have few strata, such as the playtime bands.
    """
    table = get_contingency_table()
    groups = tables.groupBy(*by).agg(
        sort_array(collect_list(array(table.n, table.exposed, table.positive))).alias(
            "margins"
        ),
        F.sum(table.exposed.cast("double") * table.positive / table.n).alias(
            "expected"
        ),
        *build_sum_exprs(CELLS),
    )
    upper_tail_udf = arrow_udf(_upper_tail_probabilities, "double")
    return groups.filter(table.has_both_groups).select(
        *by,
        table.a.alias("observed"),
        "expected",
        upper_tail_udf("margins", table.a).alias("p"),
    )


def _upper_tail_probabilities(margins: pa.Array, observed: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_upper_tail_probability, margins.to_pylist(), observed.to_pylist())),
        pa.float64(),
    )


def _upper_tail_probability(margins: list[list[int]], observed: int) -> float:
    min_counts, pmfs = zip(
        *(_hypergeometric_pmf(*stratum) for stratum in margins), strict=True
    )
    if observed <= sum(min_counts):
        return 1.0
    support_size = sum(map(len, pmfs)) - len(pmfs) + 1
    fft_size = 1 << support_size.bit_length()
    convolved_pmf = np.fft.irfft(
        np.prod([np.fft.rfft(pmf, fft_size) for pmf in pmfs], axis=0), fft_size
    )
    return float(
        np.clip(convolved_pmf[observed - sum(min_counts) : support_size].sum(), 0, 1)
    )


def _hypergeometric_pmf(n: int, exposed: int, positive: int) -> tuple[int, np.ndarray]:
    """Return the smallest exposed-positive count in the truncated support, and the PMF starting at that count."""
    mean = exposed * positive / n
    variance = mean * (1 - exposed / n) * (n - positive) / max(n - 1, 1)
    half_width = _REACH_DEVIATIONS * math.sqrt(variance) + _REACH_COUNTS
    low = max(0, exposed + positive - n, math.floor(mean - half_width))
    high = min(exposed, positive, math.ceil(mean + half_width))
    count = np.arange(low, high, dtype=float)
    pmf_ratios = (
        (exposed - count)
        * (positive - count)
        / ((count + 1) * (n - exposed - positive + count + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(pmf_ratios))])
    weights = np.exp(log_weights - log_weights.max())
    return low, weights / weights.sum()
