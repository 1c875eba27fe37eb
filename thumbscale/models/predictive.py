"""Review-level models for recommendation probability, free-copy propensity and individual treatment effects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, to_date, when

from thumbscale.models.classifier import TraitClassifier, build_review_features

SCORING_START_DATE = date(2020, 1, 1)
PROPENSITY_LIMITS = (0.01, 0.99)

# Review features other than the outcome and how the game was acquired.
_COVARIATES = ("game", "language", "band", "playtime", "library", "early_access")
_RECOMMENDATION_FEATURES = (*_COVARIATES, "purchase", "channel")

# Features across which the effect of a free copy may vary.
_EFFECT_MODIFIERS = ("game", "band", "early_access")


def split_by_date(
    reviews: DataFrame, cutoff_date: date = SCORING_START_DATE
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into those created before ``cutoff_date`` (or undated) and those created on or after it."""
    is_scoring_period = to_date("created_at") >= cutoff_date
    return reviews.filter(~is_scoring_period | isnull("created_at")), reviews.filter(
        is_scoring_period
    )


def fit_recommendation_model(reviews: DataFrame) -> TraitClassifier:
    """Fit a classifier that predicts whether a review recommends the game."""
    return TraitClassifier.fit(
        reviews, build_review_features(*_RECOMMENDATION_FEATURES), col("rec")
    )


def score_recommendations(model: TraitClassifier, reviews: DataFrame) -> DataFrame:
    """Add each review's predicted recommendation ``probability``. The observed outcome is not used."""
    return model.with_probability(
        reviews, build_review_features(*_RECOMMENDATION_FEATURES), "probability"
    )


def with_propensity_weights(reviews: DataFrame) -> DataFrame:
    """Add each review's estimated free-copy ``propensity`` and its inverse probability of treatment ``weight``.

    Weighting balances the covariates of the free and paid groups against the full population. Outcomes are not used.
    """
    features = build_review_features(*_COVARIATES)
    is_free = col("received_for_free")
    propensity = col("propensity")
    model = TraitClassifier.fit(reviews, features, is_free)
    scored_df = model.with_probability(
        reviews, features, "propensity", PROPENSITY_LIMITS
    )
    return scored_df.withColumn(
        "weight", 1 / when(is_free, propensity).otherwise(1 - propensity)
    )


def individual_effects(reviews: DataFrame) -> DataFrame:
    """Estimate the treatment effect on recommendation probability for each free-copy review.

    One model is fitted to free and paid reviews, with a free-copy main effect and interactions with game, band and
    release stage; the prior shrinks sparse groups toward the main effect. Each free review is scored as observed
    (``p_free``) and under the paid counterfactual (``p_if_paid``), and ``effect_pp`` is the difference in percentage
    points. ``discounted_rec`` is the outcome scaled by ``p_if_paid / p_free``, so its sum gives the recommendations
    expected from buyers. As with any observational estimate, this assumes no unmeasured confounding.
    """

    def build_features(is_free: Column) -> dict[str, Column]:
        covariates = build_review_features(*_COVARIATES)
        interactions = {
            f"free_by_{name}": when(is_free, covariates[name])
            for name in _EFFECT_MODIFIERS
        }
        return {**covariates, "channel": is_free, **interactions}

    model = TraitClassifier.fit(
        reviews, build_features(col("received_for_free")), col("rec")
    )
    scored_df = model.with_probability(
        reviews.filter("received_for_free"), build_features(lit(True)), "p_free"
    )
    p_free = col("p_free")
    p_if_paid = col("p_if_paid")
    return model.with_probability(
        scored_df, build_features(lit(False)), "p_if_paid"
    ).withColumns(
        {
            "effect_pp": 100 * (p_free - p_if_paid),
            "discounted_rec": col("rec") * p_if_paid / p_free,
        }
    )
