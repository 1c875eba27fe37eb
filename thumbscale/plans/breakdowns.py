"""Queries that break down the free-copy effect by subgroup and check for confounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from thumbscale.functions.parsing import normalize_language_code
from thumbscale.functions.statistics import CELLS
from thumbscale.operators import breakdowns, strata
from thumbscale.operators.cleaning import clean
from thumbscale.operators.contingency import (
    build_band_tables,
    build_contingency_tables,
    with_chi2_test,
)
from thumbscale.operators.totals import with_subtotals
from thumbscale.plans.inputs import load_reviews
from thumbscale.sources.tables import load


def strata_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the effect and the rate across bands, per game and overall (null ``app_id``)."""
    tables = build_contingency_tables(
        load_reviews(spark, tables_dir), ["app_id", "band"]
    )
    return strata.summarise_bands(
        with_subtotals(tables, ["app_id"], CELLS, label=None), ["app_id"]
    )


def bias_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chi-squared test per game and flag results that remain significant after Bonferroni correction."""
    return breakdowns.by_game(
        load_reviews(spark, tables_dir), load(spark, tables_dir, "games")
    )


def bias_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chi-squared test for each review language, overall and per band."""
    return with_chi2_test(
        build_band_tables(
            load_reviews(spark, tables_dir),
            [normalize_language_code("lang").alias("lang")],
        )
    )


def bias_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the monthly, trailing 12-month and cumulative effect."""
    return breakdowns.by_month(load_reviews(spark, tables_dir))


def bias_by_launch_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of free copies and their effect before release, at launch and later."""
    return breakdowns.by_launch_phase(
        load_reviews(spark, tables_dir), load(spark, tables_dir, "games")
    )


def bias_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chi-squared test per genre."""
    return breakdowns.by_genre(
        load_reviews(spark, tables_dir), load(spark, tables_dir, "games")
    )


def strongest_subgroups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 50 subgroups of game, band, language and year, ranked by chi-squared statistic."""
    reviews = load_reviews(spark, tables_dir).withColumn(
        "created_year", year("created_at")
    )
    return breakdowns.strongest_subgroups(
        reviews, ["app_id", "band", "lang", "created_year"]
    )


def attribute_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen for confounders by measuring each raw attribute's association with the outcome and the channel."""
    raw_reviews = load(spark, tables_dir, "raw_reviews").withColumn(
        "purchase_as_stored", col("store_purchase")
    )
    attributes = {name: name for name in ("band", "app_id", "lang", "early_access")}
    return breakdowns.attribute_association(
        clean(raw_reviews), {**attributes, "store_purchase": "purchase_as_stored"}
    )


def simpson_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each game for Simpson's paradox: an effect that changes sign after controlling for playtime."""
    return strata.simpson_reversals(
        build_contingency_tables(load_reviews(spark, tables_dir), ["app_id", "band"]),
        ["app_id"],
    )


def leave_one_game_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the overall test excluding each game in turn, to check whether a single game drives the result."""
    return strata.leave_one_out(
        build_contingency_tables(load_reviews(spark, tables_dir), ["app_id"])
    )


def pooled_odds_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Mantel-Haenszel pooled estimate and test, controlling for playtime, game or both."""
    controls = {"band": ["band"], "game": ["app_id"], "game_band": ["app_id", "band"]}
    return strata.mantel_haenszel(
        build_contingency_tables(load_reviews(spark, tables_dir), ["app_id", "band"]),
        controls,
    )


def difference_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose the overall rate difference between channels into within-band and playtime-mix components."""
    return strata.decompose_difference(
        build_contingency_tables(load_reviews(spark, tables_dir), ["band"])
    )
