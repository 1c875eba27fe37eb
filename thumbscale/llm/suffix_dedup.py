"""Remove repeated byte strings using suffix arrays, following Lee et al. (2022), "Deduplicating Training Data".

A corpus-wide suffix array is neither feasible nor necessary: suffixes that start with the same window are shuffled
to the same task (see :mod:`thumbscale.llm.repeats`). Each task shards its passages, computes the Burrows-Wheeler
transform of each shard and merges the results. Suffixes with a long common prefix form the repeated intervals.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from thumbscale.llm import arrays, bwt
from thumbscale.llm.repeats import (
    HOT_ANCHOR_LENGTHS,
    RepeatSearchConfig,
    remove_repeats,
)
from thumbscale.llm.symbols import Bytes

MIN_BYTES = 200

# Long repeats slow down suffix sorting. Round-robin sharding leaves few of them within any one shard.
_N_SHARDS = 4


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_lengths: int = HOT_ANCHOR_LENGTHS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` UTF-8 bytes that occurs more than once, within or across documents.

    Occurrences may overlap, and all are removed. Adds or replaces the columns ``n_bytes``, ``n_removed``,
    ``removed_spans`` (maximal spans as zero-based, end-exclusive byte offsets), ``kept_bytes`` and ``kept_text``.
    In ``kept_text``, partially removed characters become U+FFFD.

    Null or empty text has no bytes. Duplicate rows count as repeats of each other. IDs may be null.
    """
    matcher = partial(_find_repeated_windows, min_bytes=min_bytes)
    search = RepeatSearchConfig(
        Bytes, min_bytes, min((min_bytes + 1) // 2, 64), matcher, hot_lengths
    )
    deduped_df = remove_repeats(
        docs, search, id_col, text_col, ("n_bytes", "kept_bytes")
    )
    return deduped_df.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _find_repeated_windows(
    passages: Bytes, copies: np.ndarray, min_bytes: int
) -> np.ndarray:
    symbols = np.insert(
        passages.data.astype(np.uint16) + 1, passages.bounds[1:], bwt.END
    )
    lengths = np.diff(passages.bounds) + 1
    starts = arrays.lengths_to_offsets(lengths)[:-1]

    transforms, positions = [], []
    for shard in range(min(_N_SHARDS, len(lengths))):
        shard_positions = arrays.concat_ranges(
            starts[shard::_N_SHARDS], lengths[shard::_N_SHARDS]
        )
        shard_bwt, shard_suffix_array = bwt.transform(symbols[shard_positions])
        transforms.append(shard_bwt)
        positions.append(shard_positions[shard_suffix_array])
    interleave, lcp = bwt.merge(transforms, min_bytes)
    suffix_array = np.concatenate(positions)[interleave]

    has_full_window = arrays.concat_ranges(0, lengths) < np.repeat(
        lengths - min_bytes, lengths
    )
    occurrences = np.repeat(copies, lengths) * has_full_window
    interval_ids = arrays.lengths_to_offsets(lcp < min_bytes)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = (
        np.bincount(interval_ids, occurrences[suffix_array]) > 1
    )[interval_ids]
    return is_repeated[symbols != bwt.END]
