"""Tests for the built-in corpus queries on the sample tables."""

import hashlib

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import collect_sorted_by_id, frame
from thumbscale.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("name", "scale"),
    [
        ("substring_dedup", "0.01"),
        ("suffix_dedup", "0.001"),
        ("decontamination", "0.01"),
        ("near_dedup", "0.01"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    tables_dir = str(data_dir / f"sf{scale}")
    assert_matches_sql(
        getattr(queries, name)(spark, tables_dir),
        getattr(queries_sql, name.upper()),
        tables_dir,
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digest_columns_for_synthetic_and_null_text(spark, tmp_path):
    text = "Hello world"
    frame(
        spark, [text, "CC BY-NC, MIT license: me@example.org 219-09-9999", None]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    hello_row, _, null_row = collect_sorted_by_id(
        queries.bpe_round_trip(spark, tmp_path)
    )
    assert (hello_row, null_row) == (
        (0, 2, sha256("15496 995"), sha256(text)),
        (2, 0, sha256(""), sha256("")),
    )
    _, license_row, null_row = collect_sorted_by_id(
        queries.license_scan(spark, tmp_path)
    )
    assert license_row == (1, 11, 2, 0, 3, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.9)
    assert null_row == (2, 0, 0, None, None, "", "", 0)
    _, pii_row, null_row = collect_sorted_by_id(queries.pii_scan(spark, tmp_path))
    assert pii_row == (1, 1, 0, 0, 0, sha256("email:23:37"), "email:23:37,ssn:38:49")
    assert null_row == (2, 0, 0, 0, 0, sha256(""), "")
    assert collect_sorted_by_id(queries.quality_rules(spark, tmp_path))[2] == (
        2,
        0,
        0,
        0,
        0,
        0,
        True,
        False,
        "too_short",
    )
