import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_corpus_with_duplicates,
    mark_repeated_windows,
    frame,
    find_true_runs,
)
from thumbscale.llm import bwt
from thumbscale.llm.suffix_dedup import remove_repeated_bytes

shards_of_strings = st.lists(
    st.lists(st.text("ab", max_size=12), min_size=1, max_size=3), min_size=1, max_size=4
)


@settings(deadline=None, database=None)
@given(shards_of_strings, st.integers(1, 14))
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    shard_texts = ["".join(string + "\0" for string in shard) for shard in shards]
    transformed = [
        bwt.transform(np.frombuffer(text.encode(), np.uint8)) for text in shard_texts
    ]
    interleave, lcp = bwt.merge([transform for transform, _ in transformed], depth)

    suffixes = [
        text[i:]
        for text, (_, suffix_array) in zip(shard_texts, transformed, strict=True)
        for i in suffix_array
    ]
    prefixes = [suffix.split("\0")[0][:depth] for suffix in suffixes]
    merged = [prefixes[i] for i in interleave]
    assert merged == sorted(prefixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(merged[i : i + 2])) for i in range(len(merged) - 1)
    ]


@pytest.mark.parametrize(
    ("min_bytes", "hot_lengths"), [(200, 10**6), (200, 4), (16, 12), (1, 3)]
)
def test_matches_brute_force_across_hot_anchor_thresholds(
    spark, min_bytes, hot_lengths
):
    texts = make_corpus_with_duplicates(min_bytes + hot_lengths, max(min_bytes // 7, 6))
    encoded = [(text or "").encode() for text in texts]
    rows = collect_sorted_by_id(
        remove_repeated_bytes(frame(spark, texts), min_bytes, hot_lengths)
    )
    for row, doc_bytes, removed_mask in zip(
        rows, encoded, mark_repeated_windows(encoded, min_bytes), strict=True
    ):
        assert (row.n_bytes, row.n_removed) == (len(doc_bytes), sum(removed_mask))
        assert row.removed_spans == find_true_runs(removed_mask)
        assert row.kept_bytes == bytes(
            byte
            for byte, is_removed in zip(doc_bytes, removed_mask, strict=True)
            if not is_removed
        )


def test_repeats_can_overlap_and_end_inside_multibyte_character(spark):
    prefix = "".join(f"{number:04}" for number in range(50))
    rows = collect_sorted_by_id(
        remove_repeated_bytes(
            frame(spark, ["a" * 200, "b" * 201, prefix + "é", prefix + "è"])
        )
    )
    assert [row.n_removed for row in rows] == [0, 201, 201, 201]
    assert (rows[2].kept_bytes, rows[2].kept_text) == (b"\xa9", "\ufffd")
