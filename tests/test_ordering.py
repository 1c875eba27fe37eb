import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.builders import make_clean_reviews, frame, raw_reviews, review
from thumbscale.operators import subsets
from thumbscale.operators.ordering import (
    RANGE,
    RunningAggregate,
    with_range_id,
    with_running_aggregates,
)
from thumbscale.operators.playtime import nearest_paid_review
from thumbscale.operators.scores import score_inflation


@pytest.mark.parametrize("cuts", [None, [], [-5.0, 40.0, 40.0, 41.0, 1e9]])
def test_running_aggregates_are_independent_of_range_boundaries(spark, cuts):
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 2, None]), key, rng.choice([None, *range(9)]))
        for key in range(300)
    ]
    spans = {
        "up_to": lambda other, key: other <= key,
        "before": lambda other, key: other < key,
        "onward": lambda other, key: other >= key,
        "after": lambda other, key: other > key,
        "whole": lambda other, key: True,
    }

    def expected_sum(group, key, in_span):
        values = [
            value
            for game, other, value in rows
            if game == group and in_span(other, key) and value is not None
        ]
        return sum(values) if values else None

    ranged_df = with_range_id(
        frame(spark, rng.sample(rows, len(rows)), "game int, key bigint, value int"),
        "key",
        cuts,
    )
    result_df = with_running_aggregates(
        ranged_df,
        ["key"],
        {span: RunningAggregate(F.sum, col("value"), span) for span in spans},
        by=["game"],
    )
    assert sorted(result_df.select("key", *spans).collect()) == [
        (key, *(expected_sum(group, key, in_span) for in_span in spans.values()))
        for group, key, _ in rows
    ]


def test_skewed_key_is_spread_across_ranges_preserving_order(spark):
    df = spark.range(30_000).select(
        "id", when(col("id") % 3 == 0, 500.0).otherwise(col("id") / 7).alias("x")
    )
    rows = sorted(
        with_range_id(df, "x", spread_ties_by=["id"]).select(RANGE, "x").collect()
    )
    assert [x for _, x in rows] == sorted(x for _, x in rows)
    assert max(Counter(key_range for key_range, _ in rows).values()) < len(rows) / 6


@pytest.mark.parametrize("n", [0, 1, 137, 500, 501])
def test_take_first_rows_uses_sort_column_not_storage_order(spark, n):
    keys = random.Random(4).sample([*range(-200, 200), *range(2**62, 2**62 + 400)], 500)
    result_df = subsets.take_first_rows(
        frame(spark, [(key,) for key in keys], "seq bigint"), n
    )
    assert sorted(result_df.select("place", "seq").collect()) == list(
        enumerate(sorted(keys)[:n], start=1)
    )


def test_unrepresentative_prefix_reverses_effect_sign(spark):
    early_reviews = [review(free=i % 2 == 0, recommends=i % 2 == 1) for i in range(100)]
    later_reviews = [review(free=i % 2 == 0, recommends=i % 2 == 0) for i in range(400)]
    raw_df = raw_reviews(spark, early_reviews + later_reviews)
    result_df = subsets.prefix_sensitivity(raw_df, sizes=[100, 200, 500, 900])
    assert sorted(
        result_df.select("prefix_rows", "is_full", "diff_pp", "sign_reversed").collect()
    ) == [
        (100, False, -100, True),
        (200, False, 0, False),
        (500, True, 60, False),
    ]
    summary = subsets.sign_settling_point(raw_df).first()
    assert (
        summary.final_sign,
        summary.settled_place,
        summary.n_different,
        summary.n_changes,
    ) == (1, 201, 200, 3)


def test_block_numbers_have_gaps_with_fewer_rows_than_blocks(spark):
    blocks_df = subsets.block_sensitivity(
        raw_reviews(spark, [review(), review(minutes="junk"), review(), review()])
    )
    assert sorted(blocks_df.select("block_no", "first_seq").collect()) == [
        (1, 1),
        (17, 7),
        (34, 10),
    ]


def test_nearest_paid_review_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [
        review(
            free=rng.random() < 0.6,
            recommends=rng.random() < 0.5,
            minutes=rng.choice([50, rng.randrange(200)]),
            app_id=rng.choice([1, 1, 2, rng.randrange(60)]),
        )
        for _ in range(600)
    ]
    reviews_df = make_clean_reviews(spark, rows)
    review_rows = reviews_df.collect()

    def find_best_match(target):
        paid = [
            other
            for other in review_rows
            if other.app_id == target.app_id and not other.received_for_free
        ]
        match = min(
            paid,
            key=lambda other: (abs(other.mins - target.mins), other.mins, other.seq),
            default=None,
        )
        return (
            (match.seq, abs(match.mins - target.mins), target.rec - match.rec)
            if match
            else (None, None, None)
        )

    expected = {
        row.seq: find_best_match(row) for row in review_rows if row.received_for_free
    }
    assert {
        row.seq: row[2:] for row in nearest_paid_review(reviews_df).collect()
    } == expected


def test_ranks_scores_that_differ_beyond_double_precision(spark):
    n = 10**11
    games = [(1, 0, 0, n - 1, 1), (2, 0, 0, n, 1), (3, 0, 0, 2 * n, 2), (4, 0, 9, 1, 0)]
    ranked_df = score_inflation(
        frame(spark, games, "app_id bigint, a bigint, b bigint, c bigint, d bigint")
    )
    assert sorted(ranked_df.select("app_id", "shown_rank", "paid_rank").collect()) == [
        (1, 3, 4),
        (2, 1, 2),
        (3, 1, 2),
        (4, 4, 1),
    ]
