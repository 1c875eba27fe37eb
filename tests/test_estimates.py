"""Samples, sketches and resampling, checked against exact values computed in pandas."""

import math

import numpy as np
import pytest

from tests.comparison import load_clean_reviews_as_pandas
from thumbscale import session
from thumbscale.operators import sampling, sketches
from thumbscale.operators.resampling import bootstrap_authors
from thumbscale.plans import rates, robustness, subsets
from thumbscale.plans.inputs import load_reviews
from thumbscale.session import settings


@pytest.fixture(scope="module")
def reviews(tables):
    return load_clean_reviews_as_pandas(tables)


@pytest.fixture
def stored_differently(spark, tables):
    return load_reviews(spark, tables).repartition(7, "author_id")


def difference(pdf):
    return 100 * (pdf.rec[pdf.free].mean() - pdf.rec[~pdf.free].mean())


def test_random_samples_have_expected_size_and_variance(
    spark, tables, reviews, stored_differently
):
    draws = subsets.random_sample_sensitivity(spark, tables).collect()
    assert sorted(draws) == sorted(
        sampling.sample_differences(stored_differently).collect()
    )
    assert {row[:2] for row in draws} == {
        (pct, draw) for pct in (2, 10, 20) for draw in range(1, 21)
    }

    size_z_scores, effect_z_scores = [], []
    for row in draws:
        fraction = row.pct / 100
        expected_size = len(reviews) * fraction
        size_z_scores.append(
            (row.n_free + row.n_paid - expected_size)
            / math.sqrt(expected_size * (1 - fraction))
        )
        std_error = (
            100
            * reviews.rec.std()
            * math.sqrt((1 / row.n_free + 1 / row.n_paid) * (1 - fraction))
        )
        effect_z_scores.append((row.diff_pp - difference(reviews)) / std_error)
    for z_scores in (size_z_scores, effect_z_scores):
        assert abs(np.mean(z_scores)) < 0.5
        assert 0.65 < np.std(z_scores) < 1.35


def test_sample_is_balanced_unbiased_and_deterministic(
    spark, tables, reviews, stored_differently, monkeypatch
):
    sample = (
        subsets.balanced_sample(spark, tables)
        .toPandas()
        .rename(columns={"received_for_free": "free"})
    )
    keys = ["app_id", "band", "free"]
    quota = reviews.groupby(keys).size().unstack(fill_value=0).min(axis=1)
    expected = {
        (*stratum, free): list(range(1, k + 1))
        for stratum, k in quota.items()
        if k
        for free in (False, True)
    }
    assert sample.groupby(keys).draw_no.apply(sorted).to_dict() == expected
    assert sample.seq.is_unique
    assert len(sample.merge(reviews, on=[*keys, "seq", "rec"])) == len(sample)

    groups = reviews.groupby(keys)
    is_sampled = reviews.seq.isin(sample.seq)
    relative_rank = (groups.seq.rank() - 0.5) / groups.seq.transform("size")
    assert abs(
        (reviews.rec - groups.rec.transform("mean"))[is_sampled].sum()
    ) < math.sqrt(len(sample))
    assert abs((relative_rank - 0.5)[is_sampled].sum()) < math.sqrt(len(sample))

    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        rerun = (
            sampling.balanced_sample(stored_differently, ["app_id", "band"])
            .select("seq", "draw_no")
            .collect()
        )
    assert dict(rerun) == dict(zip(sample.seq, sample.draw_no, strict=True))


def test_bootstrap_matches_cluster_robust_standard_error(
    spark, tables, reviews, stored_differently
):
    actual = robustness.bootstrap_difference(spark, tables).collect()
    assert sorted(actual) == sorted(bootstrap_authors(stored_differently).collect())
    assert {row.band for row in actual} == {*reviews.band, "all"}
    with_author = reviews.dropna(subset="author_id")
    for row in actual:
        pdf = (
            with_author
            if row.band == "all"
            else with_author[with_author.band == row.band]
        )
        by_channel = pdf.groupby("free").rec
        scores = (
            np.where(pdf.free, 1, -1)
            * (pdf.rec - by_channel.transform("mean"))
            / by_channel.transform("size")
        )
        assert row.diff_pp == pytest.approx(difference(pdf))
        assert row.se_pp == pytest.approx(
            100 * np.linalg.norm(scores.groupby(pdf.author_id).sum()), rel=0.2
        )


def assert_within_rank_error(row, minutes):
    assert row.n == len(minutes)
    assert row.mins in minutes
    assert (minutes < row.mins).sum() <= row.n * (row.pct + 0.5) / 100 + 1
    assert (minutes <= row.mins).sum() >= row.n * (row.pct - 0.5) / 100 - 1


def test_quantiles_are_observed_playtimes_within_rank_error(spark, tables, reviews):
    groups = {
        key: group.mins.to_numpy() for key, group in reviews.groupby(["app_id", "free"])
    }
    groups |= {
        (None, free): group.mins.to_numpy() for free, group in reviews.groupby("free")
    }
    actual = rates.approx_playtime_quantiles(spark, tables).collect()
    assert {row[:3] for row in actual} == {
        (*key, pct) for key in groups for pct in sketches.PERCENTILES
    }
    for row in actual:
        assert_within_rank_error(row, groups[row.app_id, row.received_for_free])


def test_quantiles_stay_accurate_over_many_merged_sketches(spark):
    df = spark.range(400_000, numPartitions=16).selectExpr(
        "id % 2 AS app_id", "true AS received_for_free", "double(id) AS mins"
    )
    minutes = np.arange(400_000.0)
    for row in sketches.playtime_quantiles(df).collect():
        assert_within_rank_error(
            row, minutes if row.app_id is None else minutes[row.app_id :: 2]
        )


def test_approx_distinct_counts_each_author_once_per_grouping(spark, tables, reviews):
    actual = rates.approx_distinct_authors(spark, tables).collect()
    assert len(actual) == 15
    for row in actual:
        in_band = (reviews.band == row.band) | (row.band == "all")
        in_channel = (reviews.received_for_free == row.received_for_free) | (
            row.received_for_free == "all"
        )
        group = reviews[in_band & in_channel]
        assert row.n == len(group)
        assert row.n_authors == pytest.approx(group.author_id.nunique(), rel=0.03)
