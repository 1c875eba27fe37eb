import pytest

from tests.builders import frame, raw_reviews, review
from thumbscale.operators.cleaning import clean, project, validate
from thumbscale.operators.quality import count_by_status
from thumbscale.spec import Bands, StudySpec


def test_rejected_row_status_is_first_failed_rule(spark):
    cases = [
        (review("maybe", "maybe", "long"), "bad_outcome"),
        (review(None, True, "long"), "bad_exposure"),
        (review(minutes="NaN"), "bad_measure"),
        (review(minutes=None), "bad_measure"),
        (review(minutes=-0.5), "negative_measure"),
        (review(minutes=0, store_purchase="n/a"), "kept"),
    ]
    raw_df = raw_reviews(spark, [row for row, _ in cases])
    assert [row.status for row in validate(raw_df).orderBy("seq").collect()] == [
        status for _, status in cases
    ]
    assert dict(count_by_status(validate(raw_df)).collect())["malformed"] == 0
    assert clean(raw_df).select("mins", "store_purchase", "band").collect() == [
        (0, None, "1_under1h")
    ]


def test_truncation_accepts_small_negative_measure_as_zero(spark):
    raw_df = raw_reviews(
        spark, [review(minutes=-0.5), review(minutes=-1), review(minutes=59.9)]
    )
    assert sorted(
        row.mins for row in clean(raw_df, StudySpec(truncate=True)).collect()
    ) == [0, 59]


def test_cleans_arbitrary_schema_by_column_name_or_position(spark):
    schema = "`user.age` string, trial string, `odd``name` string, other string"
    raw_df = frame(spark, [("7", "False", "True", "x")], schema)
    spec = StudySpec(
        "odd`name", 3, 1, "user.age", Bands((0, 18, 120), ("child", "adult"))
    )
    assert clean(raw_df, spec).first().asDict() == {
        "rec": 1,
        "received_for_free": False,
        "store_purchase": None,
        "mins": 7,
        "band": "child",
    }
    assert project(raw_df, {"age": "user.age", "last": 3}).first().asDict() == {
        "age": "7",
        "last": "x",
    }


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match=r"lacks the columns \['verdict', 40\]"):
        clean(raw_reviews(spark, []), StudySpec(outcome="verdict", measure=40))
