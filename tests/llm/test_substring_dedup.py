import random

import pytest

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_corpus_with_duplicates,
    mark_repeated_windows,
    frame,
    generate_text,
    split_on_whitespace,
    find_true_runs,
)
from thumbscale.llm.substring_dedup import remove_repeated_words
from thumbscale.session import settings


@pytest.mark.parametrize(
    ("min_words", "hot_lengths"), [(35, 10**6), (35, 4), (9, 12), (1, 3)]
)
def test_matches_brute_force_across_hot_anchor_thresholds(
    spark, min_words, hot_lengths
):
    texts = make_corpus_with_duplicates(min_words + hot_lengths, max(min_words, 6))
    tokenized = [split_on_whitespace(text) for text in texts]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        rows = collect_sorted_by_id(
            remove_repeated_words(frame(spark, texts), min_words, hot_lengths)
        )
    for row, words, removed_mask in zip(
        rows, tokenized, mark_repeated_windows(tokenized, min_words), strict=True
    ):
        assert (row.n_words, row.n_removed) == (len(words), sum(removed_mask))
        assert row.removed_spans == find_true_runs(removed_mask)
        assert row.kept_text == " ".join(
            word
            for word, is_removed in zip(words, removed_mask, strict=True)
            if not is_removed
        )


def test_threshold_is_exact_and_matches_do_not_cross_document_boundaries(spark):
    rng = random.Random(1)
    short = generate_text(rng, 34)
    long = generate_text(rng, 35)
    words = generate_text(rng, 40).split()
    texts = [f"a {short} b", f"c {short} d", f"a {long} b", f"c {long} d"]
    texts += [" ".join(words[:20]), " ".join(words[20:]), " ".join(words)]
    assert [
        row.n_removed
        for row in collect_sorted_by_id(remove_repeated_words(frame(spark, texts)))
    ] == [0, 0, 35, 35, 0, 0, 0]
