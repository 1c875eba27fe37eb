"""Check the trend, equivalence and confounder analyses against hand-calculated examples."""

import math

import pytest

from tests.builders import frame
from thumbscale.operators.robustness import with_e_values, with_equivalence
from thumbscale.operators.strata import trend_test
from thumbscale.spec import PLAYTIME_LABELS

CELL_SCHEMA = "a bigint, b bigint, c bigint, d bigint"


def test_trend_returns_row_per_game_and_uses_fixed_band_scores(spark):
    # Recommendations out of 100 per band. Each game's overall rate is 0.5, so each band's variance is 25.
    games = {
        "gap": [30, 45, None, 75],
        "hump": [40, 60, 60, 40],
        "two": [40, None, 60, None],
        "one": [50, *[None] * 3],
    }
    rows = [
        (game, PLAYTIME_LABELS[i], 100, pos)
        for game, counts in games.items()
        for i, pos in enumerate(counts)
    ]
    counts_df = frame(
        spark, rows, "game string, band string, n bigint, pos bigint"
    ).dropna()
    trends = {row.game: row for row in trend_test(counts_df, ["game"]).collect()}
    assert trends["gap"][1:6] == pytest.approx((3, 15, 42, 42, 0))
    assert trends["hump"][1:] == pytest.approx((4, 0, 16, 0, 16, 1, math.exp(-8)))
    assert trends["two"][1:5] == pytest.approx((2, 10, 8, 8))
    assert trends["two"][5:] == (None, pytest.approx(math.erfc(2)), None)
    assert trends["one"][1:] == (1, *[None] * 6)


def test_equivalence_of_equal_rates_requires_sufficient_sample_size(spark):
    # The difference between two rates of 0.5 in groups of size n has a standard error of sqrt(1 / (2n)).
    small, large = (
        with_equivalence(frame(spark, [(100,) * 4, (10_000,) * 4], CELL_SCHEMA))
        .orderBy("a")
        .collect()
    )
    assert (small.se_pp, small.least_margin_pp) == pytest.approx(
        (5, 1.645 * 5)
    ) and not small.equivalent
    assert (large.se_pp, large.least_margin_pp) == pytest.approx(
        (0.5, 1.645 * 0.5)
    ) and large.equivalent


def test_e_values_for_doubled_and_halved_rates(spark):
    # E = RR + sqrt(RR (RR - 1)). The log ratio has variance 0.015 + 0.04, giving a confidence limit of 1.2630.
    for row in with_e_values(
        frame(spark, [(40, 60, 20, 80), (20, 80, 40, 60)], CELL_SCHEMA)
    ).collect():
        assert (row.e_value, row.e_value_of_interval) == pytest.approx(
            (2 + math.sqrt(2), 1.8394), abs=2e-4
        )
