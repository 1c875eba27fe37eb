"""Model-based estimates of the free-copy effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thumbscale.models import predictive, raking
from thumbscale.models.bands import learn_bands
from thumbscale.models.fixed_effects import fixed_effects_difference
from thumbscale.models.logistic import playtime_adjusted_effect
from thumbscale.models.shrinkage import shrunk_effects
from thumbscale.operators.contingency import build_contingency_tables
from thumbscale.plans.inputs import load_reviews
from thumbscale.session import new_output_path


def logistic_adjusted_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the free-copy odds ratio by logistic regression, with playtime as a smooth covariate."""
    return playtime_adjusted_effect(load_reviews(spark, tables_dir))


def raked_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the effect after raking paid reviews to the game, language and playtime margins of free reviews."""
    return raking.raked_difference(load_reviews(spark, tables_dir))


def game_author_fixed_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the free-copy effect with fixed effects for game, author and playtime band."""
    return fixed_effects_difference(load_reviews(spark, tables_dir))


def shrunk_game_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shrink each game's odds ratio toward the pooled estimate, based on the between-game variance."""
    return shrunk_effects(
        build_contingency_tables(load_reviews(spark, tables_dir), ["app_id"])
    )


def learned_playtime_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the four playtime bands that best separate recommendation rates."""
    return learn_bands(load_reviews(spark, tables_dir))


def recommendation_model(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on reviews before 2020, save it, and predict recommendation probabilities from 2020 onward."""
    train_df, test_df = predictive.split_by_date(load_reviews(spark, tables_dir))
    model = predictive.fit_recommendation_model(train_df)
    model.save(output or new_output_path(spark, "recommendation-model"))
    return predictive.score_recommendations(model, test_df).select(
        "seq", "rec", "probability"
    )


def propensity_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a propensity weight for each review to balance the free and paid groups."""
    weighted = predictive.with_propensity_weights(load_reviews(spark, tables_dir))
    return weighted.select("seq", "received_for_free", "propensity", "weight")


def individual_effect_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each free review's individual treatment effect and its recommendation discounted for that effect."""
    effects = predictive.individual_effects(load_reviews(spark, tables_dir))
    return effects.select(
        "seq", "app_id", "rec", "p_free", "p_if_paid", "effect_pp", "discounted_rec"
    )
