"""Significance tests for the difference between free and paid recommendation rates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from thumbscale.functions.parsing import finite_or_null
from thumbscale.functions.statistics import get_contingency_table
from thumbscale.operators.breakdowns import month_written
from thumbscale.operators.contingency import (
    build_band_tables,
    build_contingency_tables,
    stratified_test,
    with_significance,
    with_group_rates,
    with_margins,
    with_chi2_test,
)
from thumbscale.operators.multiplicity import with_false_discovery_rate
from thumbscale.operators.rates import COUNT_COLUMNS, count_outcomes
from thumbscale.operators.resampling import permutation_test
from thumbscale.operators.strata import (
    fisher_test_sparse_strata,
    homogeneity_test,
    trend_test,
)
from thumbscale.operators.tallies import significance_report, tables_from_tallies
from thumbscale.operators.totals import with_subtotals
from thumbscale.plans.inputs import load_reviews
from thumbscale.sources.tables import load
from thumbscale.spec import Bands

QUANTITY_BANDS = Bands((0, 10, 25, math.inf), ("1_under10", "2_10to25", "3_from25"))


def bias_test_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the primary analysis: test free against paid recommendation rates, overall and per playtime band."""
    return with_significance(
        with_group_rates(build_band_tables(load_reviews(spark, tables_dir)))
    )


def bias_test_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test free against paid recommendation rates over all clean reviews. Always returns one row."""
    return with_significance(
        with_group_rates(build_contingency_tables(load_reviews(spark, tables_dir)))
    )


def bias_test_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test the recommendation rate of external keys against store purchases. Always returns one row."""
    table = build_contingency_tables(
        load_reviews(spark, tables_dir), exposure=~col("store_purchase")
    )
    return with_significance(with_group_rates(table, "rate_key", "rate_store"))


def bias_test_any_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stratified test to return rates of discounted and full-price order lines, by quantity band."""
    return stratified_test(
        load(spark, tables_dir, "lineitem"),
        outcome=col("l_returnflag") == "R",
        exposure=finite_or_null("l_discount") > 0,
        measure="l_quantity",
        bands=QUANTITY_BANDS,
    )


def playtime_trend_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rates across playtime bands for trend and nonlinearity, per game and overall (null ``app_id``)."""
    counts = count_outcomes(load_reviews(spark, tables_dir), ["app_id", "band"])
    return trend_test(
        with_subtotals(counts, ["app_id"], COUNT_COLUMNS, label=None), ["app_id"]
    )


def _game_band_contingency_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_contingency_tables(load_reviews(spark, tables_dir), ["app_id", "band"])


def contingency_2x2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return observed counts, margins and expected counts of channel by recommendation, per game and band."""
    return with_margins(_game_band_contingency_tables(spark, tables_dir))


def chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute Pearson's chi-square statistic per game and band."""
    return with_chi2_test(_game_band_contingency_tables(spark, tables_dir)).drop(
        "diff_pp", "p"
    )


def chi_square_p_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the upper-tail p-value of the chi-square statistic per game and band."""
    return with_chi2_test(_game_band_contingency_tables(spark, tables_dir)).select(
        "app_id", "band", "chi2", "p"
    )


def phi_effect_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the phi effect size per game and band. Unlike the p-value, it does not scale with sample size."""
    return with_significance(_game_band_contingency_tables(spark, tables_dir)).select(
        "app_id", "band", get_contingency_table().n.alias("n"), "phi"
    )


def rate_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the free and paid rates and their difference per game and band."""
    test_results = with_chi2_test(
        with_group_rates(_game_band_contingency_tables(spark, tables_dir))
    )
    return test_results.select("app_id", "band", "rate_free", "rate_paid", "diff_pp")


def thin_strata_exact_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run Fisher's exact test on the (game, band, month) strata that are too sparse for the chi-square test."""
    dated_reviews = load_reviews(spark, tables_dir).filter(isnotnull("created_at"))
    return fisher_test_sparse_strata(
        build_contingency_tables(dated_reviews, ["app_id", "band", month_written()])
    )


def stratified_permutation_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a permutation test per game for a higher free-copy rate, stratified by playtime band.

    The test makes no large-sample assumption.
    """
    return permutation_test(
        _game_band_contingency_tables(spark, tables_dir), ["app_id"]
    )


def bias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return formatted test results for each study in ``study_counts``, overall and per band."""
    return significance_report(load(spark, tables_dir, "study_counts")).drop("text")


def counted_strata_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test each study and band in ``study_counts``, controlling the false discovery rate across all tests."""
    test_results = with_chi2_test(
        tables_from_tallies(load(spark, tables_dir, "study_counts"))
    )
    return with_false_discovery_rate(test_results, ["study_id", "band"])


def effect_homogeneity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether the effect size differs between playtime bands for each study in ``study_counts``."""
    return homogeneity_test(
        tables_from_tallies(load(spark, tables_dir, "study_counts")), ["study_id"]
    )
