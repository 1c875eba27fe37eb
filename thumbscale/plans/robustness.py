"""Robustness checks: finer controls, clustered and bootstrap errors, and misreporting of the free-copy flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from thumbscale.operators import playtime, robustness
from thumbscale.operators.contingency import build_band_tables
from thumbscale.operators.resampling import bootstrap_authors
from thumbscale.plans.inputs import load_reviews


def within_author_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the within-author difference between free and paid recommendation rates."""
    return robustness.within_author_difference(load_reviews(spark, tables_dir))


def playtime_matched_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each free review to the paid review of the same game with the nearest playtime."""
    return playtime.nearest_paid_review(load_reviews(spark, tables_dir))


def playtime_decile_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test for bias by within-game playtime decile, since playtime is not comparable between short and long games."""
    return playtime.decile_tests(load_reviews(spark, tables_dir))


def clustered_difference_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute standard errors of the rate difference: unclustered, clustered by game and clustered by author."""
    cluster_columns = {"row": None, "game": "app_id", "author": "author_id"}
    return robustness.clustered_errors(load_reviews(spark, tables_dir), cluster_columns)


def bootstrap_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the uncertainty of the effect, overall and per band, with an author-level cluster bootstrap."""
    return bootstrap_authors(load_reviews(spark, tables_dir))


def proxy_flag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate external key activation as a proxy for the free-copy flag."""
    return robustness.external_key_agreement(load_reviews(spark, tables_dir))


def underreporting_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the true effect assuming that only a fraction of free copies are self-reported."""
    return robustness.underreporting(build_band_tables(load_reviews(spark, tables_dir)))


def purchase_equivalence_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether the rates for external keys and store purchases are equivalent within one percentage point."""
    reviews = load_reviews(spark, tables_dir).filter(isnotnull("store_purchase"))
    return robustness.with_equivalence(
        build_band_tables(reviews, exposure=~col("store_purchase"))
    )


def hidden_confounder_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute E-values: how strong an unmeasured confounder would have to be to explain away the effect."""
    return robustness.with_e_values(build_band_tables(load_reviews(spark, tables_dir)))
