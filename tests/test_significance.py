import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.builders import frame
from tests.comparison import assert_same_rows, connect_duckdb
from thumbscale.operators.contingency import build_contingency_tables, with_significance
from thumbscale.operators.multiplicity import with_false_discovery_rate
from thumbscale.operators.resampling import permutation_test
from thumbscale.operators.strata import (
    decompose_difference,
    simpson_reversals,
    summarise_bands,
)
from thumbscale.operators.tallies import significance_report, tables_from_tallies
from thumbscale.plans.common_sql import GAME_BAND_TABLES
from thumbscale.plans.significance import stratified_permutation_test

CELL_SCHEMA = "a bigint, b bigint, c bigint, d bigint"

# Counts from a corpus of 21.7 million reviews: (positive, total) for free and paid copies in each band.
CORPUS = {
    "1_under1h": ((35297, 49889), (434827, 658032)),
    "2_1to10h": ((187268, 211014), (4209670, 4782407)),
    "3_10to100h": ((261111, 280917), (8912676, 9827394)),
    "4_over100h": ((126332, 145012), (4834260, 5767001)),
}


@pytest.fixture
def corpus(spark):
    rows = [
        (1, band, flag, *counts)
        for band, channels in CORPUS.items()
        for flag, counts in zip(("True", "False"), channels, strict=True)
    ]
    return frame(
        spark,
        rows,
        "study_id bigint, band string, received_for_free string, positive bigint, total bigint",
    )


def test_corpus_report_matches_known_results(corpus):
    report = {row.label: row for row in significance_report(corpus).collect()}
    assert {
        label: (row.diff_pp, row.chi2, row.p, row.phi) for label, row in report.items()
    } == {
        "AGGREGATE": ("+1.38", "1158.78", "5.551e-254", "0.00730"),
        "1_under1h": ("+4.67", "453.59", "1.192e-100", "0.02531"),
        "2_1to10h": ("+0.72", "100.33", "1.288e-23", "0.00448"),
        "3_10to100h": ("+2.26", "1658.66", "< 1e-300", "0.01281"),
        "4_over100h": ("+3.29", "1135.33", "6.932e-249", "0.01386"),
    }
    assert report["AGGREGATE"].text.splitlines()[:3] == [
        "Study 1, AGGREGATE",
        "  free copies   610008 of 686832 recommend, rate 0.8881",
        "  paid copies   18391433 of 21034834 recommend, rate 0.8743",
    ]


def test_corpus_effect_sign_is_consistent_and_rate_peaks_in_middle_band(corpus):
    summary = summarise_bands(tables_from_tallies(corpus), ["study_id"]).first()
    assert summary == (1, 4, True, "1_under1h", "3_10to100h", False)


def test_decomposition_components_sum_to_overall_difference(corpus):
    components = decompose_difference(tables_from_tallies(corpus)).collect()
    assert sum(row.within_pp + row.mix_pp for row in components) == pytest.approx(
        1.3815, abs=5e-5
    )


def test_zero_marginal_total_keeps_row_with_null_statistics(spark):
    expected = {
        (10, 10, 10, 10): (0.0, 0.0, 1.0, 0.0, False),
        (30, 20, 20, 30): (20.0, 4.0, math.erfc(math.sqrt(2)), 0.2, True),
        (100, 0, 0, 100): (100.0, 200.0, math.erfc(10), 1.0, True),
        (5, 0, 7, 0): (0.0, None, None, None, None),
        (0, 0, 3, 4): (None,) * 5,
        (0, 0, 0, 0): (None,) * 5,
    }
    result_df = with_significance(frame(spark, list(expected), CELL_SCHEMA))
    assert_same_rows(
        result_df.collect(),
        [cells + stats for cells, stats in expected.items()],
        result_df.columns,
    )


def test_contingency_tables_apply_frequency_weights(spark):
    df = frame(
        spark,
        [(True, 1, 5), (True, 1, 2), (False, 0, 3), (None, 1, 9)],
        "x boolean, y int, n bigint",
    )
    assert build_contingency_tables(
        df, exposure="x", outcome="y", weight="n"
    ).collect() == [(7, 0, 0, 3)]


def test_detects_textbook_simpsons_paradox(spark):
    tables_df = frame(
        spark, [(1, 81, 6, 234, 36), (1, 192, 71, 55, 25)], f"id int, {CELL_SCHEMA}"
    )
    result = simpson_reversals(tables_df, ["id"]).first()
    assert result.crude_pp < 0 < result.adjusted_pp
    assert result.sign_reversed and result.every_band_opposed


def test_false_discovery_rates_with_heavy_ties(spark):
    rng = random.Random(2)
    p_values = [
        rng.choice([0.0, 1.0, 0.02, None, rng.random() ** 4]) for _ in range(2000)
    ]
    sorted_p = sorted(p for p in p_values if p is not None)
    adjusted_p = [len(sorted_p) * p / rank for rank, p in enumerate(sorted_p, start=1)]
    expected = [
        None if p is None else min(adjusted_p[sorted_p.index(p) :]) for p in p_values
    ]

    result_df = with_false_discovery_rate(
        frame(spark, enumerate(p_values), "id int, p double"), ["id"]
    )
    assert_same_rows(
        result_df.select("id", "q").collect(), list(enumerate(expected)), ["id", "q"]
    )


def test_permutation_p_values_are_exact(spark, awkward_tables):
    tables_by_game = {}
    for app_id, _, *table in (
        connect_duckdb(awkward_tables).sql(GAME_BAND_TABLES).fetchall()
    ):
        tables_by_game.setdefault(app_id, []).append(table)

    def compute_exact_result(tables):
        counts = Counter({0: 1})
        for a, b, c, d in tables:
            previous_counts, counts = counts, Counter()
            for total, count in previous_counts.items():
                for x in range(a + b + 1):
                    counts[total + x] += (
                        count * math.comb(a + c, x) * math.comb(b + d, a + b - x)
                    )
        observed = sum(table[0] for table in tables)
        mean = Fraction(sum(total * n for total, n in counts.items()), counts.total())
        return (
            observed,
            float(mean),
            sum(n for total, n in counts.items() if total >= observed) / counts.total(),
        )

    expected = {
        app_id: pytest.approx(compute_exact_result(tables), abs=1e-12)
        for app_id, tables in tables_by_game.items()
        if any(a + b for a, b, _, _ in tables) and any(c + d for _, _, c, d in tables)
    }
    assert {
        row.app_id: row[1:]
        for row in stratified_permutation_test(spark, awkward_tables).collect()
    } == expected


def test_permutation_test_handles_counts_in_the_billions(spark):
    # The count has a standard deviation of sqrt(n) / 2 = 25,000 and is two standard deviations above its mean.
    n, excess = 25 * 10**8, 50_000
    tables_df = frame(
        spark,
        [(1, n + excess, n - excess, n - excess, n + excess)],
        f"id int, {CELL_SCHEMA}",
    )
    assert permutation_test(tables_df, ["id"]).first().p == pytest.approx(
        math.erfc(math.sqrt(2)) / 2, rel=1e-3
    )
