"""Check fitted estimates against dense linear algebra, and predictive models against held-out reviews."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from tests.builders import make_clean_reviews, frame, review
from tests.comparison import (
    assert_same_rows,
    load_clean_reviews_as_pandas,
    connect_duckdb,
)
from thumbscale import session
from thumbscale.models import fixed_effects, predictive, raking
from thumbscale.models.bands import learn_bands
from thumbscale.models.classifier import TraitClassifier, build_review_features
from thumbscale.models.logistic import fit_logistic, playtime_adjusted_effect
from thumbscale.models.shrinkage import shrunk_effects
from thumbscale.plans import models
from thumbscale.plans.common_sql import GAME_TABLES
from thumbscale.plans.inputs import load_reviews


@pytest.fixture(scope="module")
def reviews(tables):
    return load_clean_reviews_as_pandas(tables)


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_logistic_fit_reaches_maximum_likelihood_with_extreme_playtimes(
    spark, awkward_tables
):
    fit = models.logistic_adjusted_effect(spark, awkward_tables).toPandas()
    assert list(fit.term) == ["intercept", "free", "log_mins", "log_mins_sq"]
    pdf = load_clean_reviews_as_pandas(awkward_tables)
    x = np.log1p(pdf.mins)
    design = np.column_stack([np.ones(len(pdf)), pdf.free, x, x**2]).astype(float)
    fitted = 1 / (1 + np.exp(-design @ fit.coefficient))
    information = design.T @ (design * (fitted * (1 - fitted))[:, None])
    assert design.T @ (pdf.rec - fitted) == pytest.approx(np.zeros(4), abs=1e-7)
    assert fit.std_error.to_numpy() == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(information))), rel=1e-7
    )
    assert fit.odds_ratio.to_numpy() == pytest.approx(np.exp(fit.coefficient))


def test_unidentifiable_logistic_model_returns_null_coefficients(spark):
    paid_df = make_clean_reviews(
        spark,
        [review(recommends=minutes % 3 > 0, minutes=minutes) for minutes in range(20)],
    )
    assert {row.coefficient for row in playtime_adjusted_effect(paid_df).collect()} == {
        None
    }


def test_logistic_fit_distinguishes_separation_from_non_convergence(spark):
    terms = {"intercept": lit(1), "x": F.col("x")}
    separated_df, overlapping_df = (
        frame(spark, [(0, 9, 4), (1, 9, pos)], "x int, n int, pos int")
        for pos in (9, 8)
    )
    assert {row.coefficient for row in fit_logistic(separated_df, terms).collect()} == {
        None
    }
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(overlapping_df, terms, max_passes=2)


def fit_least_squares_effect(pdf):
    dummies = pd.get_dummies(pdf[["app_id", "author_id", "band"]].astype(str))
    design = np.column_stack([pdf.free, dummies]).astype(float)
    return 100 * np.linalg.lstsq(design, pdf.rec.astype(float), rcond=None)[0][0]


def test_fixed_effects_match_dummy_variable_least_squares(spark, awkward_tables):
    pdf = load_clean_reviews_as_pandas(awkward_tables).dropna(subset="author_id")
    expected = (
        len(pdf),
        pdf.app_id.nunique(),
        pdf.author_id.nunique(),
        fit_least_squares_effect(pdf),
    )
    assert models.game_author_fixed_effects(
        spark, awkward_tables
    ).first() == pytest.approx(expected, rel=1e-9)


def test_fixed_effects_match_within_estimator_for_many_games(spark):
    choice = random.Random(7).choice
    flags = [True, False]
    rows = [
        review(
            choice(flags),
            choice(flags),
            choice([5, 100]),
            app_id=index % 2500,
            author_id=choice(range(60)),
        )
        for index in range(10_000)
    ]
    reviews_df = make_clean_reviews(spark, rows)
    # Demeaning by game absorbs the game fixed effects exactly, leaving few enough columns for a dense solver.
    pdf = reviews_df.toPandas()
    encoded = pd.get_dummies(
        pdf[["rec", "received_for_free", "author_id", "band"]],
        columns=["author_id", "band"],
    )
    demeaned = (
        encoded.astype(float)
        - encoded.astype(float).groupby(pdf.app_id).transform("mean")
    ).to_numpy()
    expected = 100 * np.linalg.lstsq(demeaned[:, 1:], demeaned[:, 0], rcond=None)[0][0]
    actual = fixed_effects.fixed_effects_difference(reviews_df).first()
    assert actual == pytest.approx((10_000, 2500, 60, expected), rel=1e-8)


def test_effect_is_null_when_channel_is_collinear_with_game(spark):
    rows = [
        review(game == 1, author > game, app_id=game, author_id=author)
        for game in (1, 2)
        for author in range(4)
    ]
    assert fixed_effects.fixed_effects_difference(
        make_clean_reviews(spark, rows)
    ).first() == (8, 2, 4, None)


def test_raking_results_match_with_and_without_broadcast(
    spark, awkward_tables, monkeypatch
):
    broadcast_df = raking.raked_difference(
        load_reviews(spark, awkward_tables), sweeps=2
    )
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_df = raking.raked_difference(
            load_reviews(spark, awkward_tables), sweeps=2
        )
        assert_same_rows(
            shuffle_df.collect(), broadcast_df.collect(), broadcast_df.columns
        )


def test_classifier_converges_or_raises(spark, tables):
    df = load_reviews(spark, tables)
    features = build_review_features("game", "band", "channel")
    with pytest.raises(ArithmeticError, match="did not converge in 3 passes"):
        TraitClassifier.fit(df, features, F.col("rec"), max_passes=3)

    model = TraitClassifier.fit(df, features, F.col("rec"))
    hasher, regression = model.pipeline.stages
    gradient = -3.0 * regression.coefficients.toArray()
    inputs = {
        name: col.cast("string")
        for name, col in zip(hasher.getInputCols(), features.values(), strict=True)
    }
    for row in (
        model.pipeline.transform(df.withColumns(inputs))
        .select("features", "rec", "probability")
        .collect()
    ):
        gradient[row.features.indices] += row.features.values * (
            row.rec - row.probability[1]
        )
    assert np.abs(gradient).max() < 0.05


def test_shrinkage_solves_moment_equation(spark, tables):
    actual = (
        models.shrunk_game_effects(spark, tables)
        .toPandas()
        .set_index("app_id")
        .sort_index()
    )
    games = (
        connect_duckdb(tables).sql(GAME_TABLES).df().set_index("app_id").sort_index()
    )
    games = games.query("a + b >= 5 and c + d >= 5") + 0.5
    effect = np.log(games.a * games.d / (games.b * games.c))
    variance = (1 / games).sum(axis=1)
    (tau2,) = set(actual.tau2)
    pooled_effect = np.average(effect, weights=1 / (variance + tau2))
    assert list(actual.index) == list(games.index)
    assert ((effect - pooled_effect) ** 2 / (variance + tau2)).sum() == pytest.approx(
        len(games) - 1, rel=1e-10
    )
    assert np.log(actual.raw_odds_ratio).to_numpy() == pytest.approx(effect.to_numpy())
    assert np.log(actual.common_odds_ratio).to_numpy() == pytest.approx(pooled_effect)
    expected = pooled_effect + (effect - pooled_effect) * tau2 / (tau2 + variance)
    assert np.log(actual.shrunk_odds_ratio).to_numpy() == pytest.approx(
        expected.to_numpy()
    )


def test_homogeneous_games_shrink_to_pooled_effect(spark):
    games_df = frame(
        spark,
        [(10, 5, 9, 6), (11, 5, 9, 6), (1, 1, 9, 9)],
        "a bigint, b bigint, c bigint, d bigint",
    )
    actual = shrunk_effects(games_df).collect()
    assert [(row.tau2, row.shrunk_odds_ratio) for row in actual] == [
        (0, actual[0].common_odds_ratio)
    ] * 2


def make_reviews_from_counts(spark, counts):
    """Expand ``(minutes, n, positive)`` tuples into one row per review."""
    counts_df = frame(spark, counts, "mins double, n int, pos int")
    exploded_df = counts_df.withColumn("row", explode(sequence(lit(1), "n")))
    return exploded_df.select(
        "mins", (F.col("row") <= F.col("pos")).cast("int").alias("rec")
    )


def test_learned_bands_match_exhaustive_search(spark):
    rng = random.Random(8)
    points = [
        (3.0 + 7 * index, n := rng.randrange(1, 40), rng.randrange(n + 1))
        for index in range(40)
    ]
    total = sum(n for _, n, _ in points)
    rate = sum(pos for _, _, pos in points) / total

    def compute_gain(bands):
        return (
            sum(n * (pos / n - rate) ** 2 for n, pos in bands)
            if min(bands)[0] >= 0.02 * total
            else 0
        )

    def aggregate_bands(edges):
        return [
            tuple(sum(point[i] for point in points[low:high]) for i in (1, 2))
            for low, high in pairwise(edges)
        ]

    best_cuts = max(
        combinations(range(1, 40), 3),
        key=lambda cuts: compute_gain(aggregate_bands([0, *cuts, 40])),
    )
    actual = (
        learn_bands(make_reviews_from_counts(spark, points))
        .orderBy("band_no")
        .collect()
    )
    edges = [0, *(points[cut][0] for cut in best_cuts), None]
    assert [(row.from_mins, row.to_mins) for row in actual] == list(pairwise(edges))
    assert [(row.n, row.pos) for row in actual] == aggregate_bands([0, *best_cuts, 40])


def test_learn_bands_finds_unique_feasible_split_and_is_empty_when_infeasible(spark):
    uniform_df = spark.range(10_004).select(
        F.col("id").cast("double").alias("mins"), (F.col("id") % 2).alias("rec")
    )
    skewed_df = uniform_df.union(
        make_reviews_from_counts(spark, [(1e6, 5002, 0), (2e6, 235_094, 0)])
    )
    assert [row.n for row in learn_bands(skewed_df).collect()] == [
        5002,
        5002,
        5002,
        235_094,
    ]
    assert learn_bands(skewed_df, min_share=Fraction(5003, 250_100)).isEmpty()


def test_saved_model_outperforms_band_rate_baseline_on_holdout(
    spark, tables, reviews, tmp_path
):
    path = str(tmp_path / "model")
    scored = (
        models.recommendation_model(spark, tables, path)
        .toPandas()
        .set_index("seq")
        .sort_index()
    )
    is_holdout = reviews.created_at >= "2020-01-01"
    holdout = reviews[is_holdout]
    assert list(scored.index) == list(holdout.seq)
    baseline = reviews[~is_holdout].groupby("band").rec.mean()[holdout.band].to_numpy()
    assert log_loss(scored.rec, scored.probability) < 0.97 * log_loss(
        holdout.rec, baseline
    )
    assert scored.probability.mean() == pytest.approx(holdout.rec.mean(), abs=0.03)

    flipped = predictive.split_by_date(load_reviews(spark, tables))[1].withColumn(
        "rec", 1 - F.col("rec")
    )
    rescored = predictive.score_recommendations(
        TraitClassifier.load(path), flipped
    ).select("seq", "probability")
    assert dict(rescored.collect()) == scored.probability.to_dict()


def test_propensity_weights_balance_channels(spark, tables, reviews):
    pdf = (
        models.propensity_weights(spark, tables)
        .toPandas()
        .merge(reviews[["seq", "band", "free"]])
    )
    assert len(pdf) == len(reviews)
    assert pdf.propensity.between(0.01, 0.99).all()
    assert pdf.propensity.mean() == pytest.approx(pdf.free.mean(), abs=0.005)
    assert log_loss(pdf.free, pdf.propensity) < 0.9 * log_loss(
        pdf.free, pdf.free.mean()
    )
    weights = pdf.pivot_table("weight", "band", "free", "sum")
    shares = weights / weights.sum()
    assert (shares[True] - shares[False]).abs().max() < 0.03


def test_individual_effects_recover_simulated_effect_despite_confounding(spark):
    # Game 1 has a lower baseline rate, a higher share of free copies, and the only treatment effect (30 points).
    rng = random.Random(9)
    rows = []
    for game, free_share, paid_rate, effect in [
        (1, 0.5, 0.4, 0.3),
        (2, 0.2, 0.8, 0.0),
    ] * 4000:
        is_free = rng.random() < free_share
        rows.append(
            review(is_free, rng.random() < paid_rate + effect * is_free, app_id=game)
        )
    effects_df = predictive.individual_effects(make_clean_reviews(spark, rows))
    actual = {
        row[0]: row[1:]
        for row in effects_df.groupBy("app_id")
        .avg("effect_pp", "discounted_rec")
        .collect()
    }
    assert [actual[game][0] for game in (1, 2)] == pytest.approx([30, 0], abs=4)
    assert [actual[game][1] for game in (1, 2)] == pytest.approx([0.4, 0.8], abs=0.03)
