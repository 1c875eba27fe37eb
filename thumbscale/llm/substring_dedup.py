"""Remove repeated word sequences using seed-and-extend matching.

Passages are joined on their winnowed anchors, each match is extended word by word in both directions, and matches
that reach the length threshold are removed. :mod:`thumbscale.llm.repeats` performs the distributed join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from thumbscale.llm import arrays
from thumbscale.llm.repeats import (
    HOT_ANCHOR_LENGTHS,
    RepeatSearchConfig,
    remove_repeats,
)
from thumbscale.llm.symbols import Words, count_windows

MIN_WORDS = 35


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    hot_lengths: int = HOT_ANCHOR_LENGTHS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first.
    Adds or replaces the columns ``n_words``, ``n_removed``, ``removed_spans`` (maximal spans as zero-based,
    end-exclusive word offsets) and ``kept_text`` (the remaining words joined by single spaces).

    Null or empty text has no words. Duplicate rows count as repeats of each other. IDs may be null.
    """
    anchor_words = (min_words + 1) // 2
    matcher = partial(
        _find_repeated_windows, min_words=min_words, anchor_words=anchor_words
    )
    search = RepeatSearchConfig(Words, min_words, anchor_words, matcher, hot_lengths)
    deduped_df = remove_repeats(
        docs, search, id_col, text_col, ("n_words", "kept_text")
    )
    return deduped_df.withColumn("kept_text", col("kept_text").cast("string"))


def _find_repeated_windows(
    words: Words, copies: np.ndarray, min_words: int, anchor_words: int
) -> np.ndarray:
    n_words = np.diff(words.bounds)
    n_windows = count_windows(words.bounds, min_words)
    window_starts = arrays.concat_ranges(words.bounds[:-1], n_windows)

    # Pad passages with unique negative sentinels so that matches cannot cross passage boundaries.
    word_positions = arrays.concat_ranges(
        words.bounds[:-1] + min_words + np.arange(len(n_words)), n_words
    )
    sequence = -1 - np.arange(
        words.bounds[-1] + len(n_words) + 2 * min_words, dtype=np.int32
    )
    sequence[word_positions] = words.ids()

    seeds = word_positions[
        _find_anchor_positions(words, window_starts, min_words, anchor_words)
    ]
    starts, ends = np.concatenate(
        [
            np.empty((2, 0), int),
            *_extend_seeds(sequence, seeds, min_words, anchor_words),
        ],
        axis=1,
    )
    is_repeated = (
        arrays.compute_coverage(len(sequence), starts, ends - min_words + 1) > 0
    )[word_positions]
    is_repeated[window_starts[np.repeat(copies > 1, n_windows)]] = True
    return is_repeated


def _find_anchor_positions(
    words: Words, window_starts: np.ndarray, min_words: int, anchor_words: int
) -> np.ndarray:
    ngram_hashes = arrays.rolling_hash(words.hashes(), anchor_words)
    return np.unique(
        window_starts
        + sliding_window_view(ngram_hashes, min_words - anchor_words + 1)[
            window_starts
        ].argmin(axis=1)
    )


def _extend_seeds(
    sequence: np.ndarray, seeds: np.ndarray, min_words: int, anchor_words: int
) -> Iterator[np.ndarray]:
    """Yield the starts and ends of matches of at least ``min_words``, avoiding an all-pairs comparison of seeds.

    Seeds are sorted by the words starting at their anchor, so each seed's longest right extension is with an adjacent
    seed. Each left extension splits the seed groups by one more word, preserving the sort order within each group.
    """
    windows = sliding_window_view(sequence, min_words)
    seeds = seeds[
        np.argsort(windows[seeds].view(f"V{sequence.itemsize * min_words}").ravel())
    ]
    group_ids = np.zeros(len(seeds), np.int64)
    for left_length in range(min_words - anchor_words + 1):
        if len(seeds) < 2:
            return
        seed_windows = windows[seeds]
        is_equal = seed_windows[1:] == seed_windows[:-1]
        right_lengths = np.where(
            is_equal.all(axis=1), min_words, is_equal.argmin(axis=1)
        ) * (group_ids[1:] == group_ids[:-1])
        meets_min_length = left_length + right_lengths >= min_words
        for positions in (seeds[:-1], seeds[1:]):
            yield np.stack([positions - left_length, positions + right_lengths])[
                :, meets_min_length
            ]

        shares_anchor = np.concatenate(
            [[False], right_lengths >= anchor_words, [False]]
        )
        has_match = shares_anchor[:-1] | shares_anchor[1:]
        seeds = seeds[has_match]
        group_ids = (np.cumsum(~shares_anchor[:-1])[has_match] << 32) + sequence[
            seeds - left_length - 1
        ]
        order = np.argsort(group_ids, kind="stable")
        seeds, group_ids = seeds[order], group_ids[order]
