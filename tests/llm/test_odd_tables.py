"""Contract tests for all operators: nulls, duplicate rows, very long texts, column name conflicts and empty tables."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import generate_text
from thumbscale.llm import bpe
from thumbscale.llm.decontamination import find_contamination
from thumbscale.llm.html_extraction import extract_main_text
from thumbscale.llm.kneser_ney import train
from thumbscale.llm.licenses import scan_licenses
from thumbscale.llm.near_dedup import find_near_duplicates
from thumbscale.llm.pii import find_pii
from thumbscale.llm.quality_classifier import classify_by_perplexity
from thumbscale.llm.quality_rules import apply_quality_rules
from thumbscale.llm.substring_dedup import remove_repeated_words
from thumbscale.llm.suffix_dedup import remove_repeated_bytes

_RNG = random.Random(7)
DUPLICATED_TEXT = f"{generate_text(_RNG, 57)} MIT License me@example.org"
LONG_TEXT = f"{generate_text(_RNG, 100_000)} MIT License me@example.org"
ROWS = [
    (1, None, None),
    (2, "", "en"),
    (None, DUPLICATED_TEXT, "en"),
    (None, DUPLICATED_TEXT, "en"),
    (2, LONG_TEXT, None),
]
CONFLICTING_COLUMNS = "row_key key result RESULT_ marks language size words text_hash row kept n_words score perplexity".split()


def decontaminate(docs):
    benchmark_df = docs.sparkSession.createDataFrame(
        [(1, "mit license")], "item_id long, text string"
    )
    return find_contamination(docs, benchmark_df)


# Each case: operator, output expression, and expected values for null or empty text, duplicate rows and long text.
CASES = {
    "html": (
        lambda docs: extract_main_text(docs, "text"),
        "length(text)",
        0,
        len(DUPLICATED_TEXT),
        len(LONG_TEXT),
    ),
    "substrings": (remove_repeated_words, "n_words - n_removed", 0, 0, 100_003),
    "classifier": (
        lambda docs: classify_by_perplexity(docs, train(docs), passes=1),
        "kept",
        False,
        True,
        True,
    ),
    "bpe": (
        lambda docs: bpe.round_trip(docs, bpe.Vocabulary.from_file()),
        "string(decoded)",
        "",
        DUPLICATED_TEXT,
        LONG_TEXT,
    ),
    "suffixes": (remove_repeated_bytes, "kept_text", "", "", LONG_TEXT),
    "licenses": (scan_licenses, "score", 0, 0.7, 0.7),
    "decontamination": (decontaminate, "n_words - n_hit", 0, 60, 100_003),
    "rules": (apply_quality_rules, "kept", False, True, True),
    "near": (find_near_duplicates, "if(kept, sign(n_shingles), -1)", 0, 1, 1),
    "pii": (find_pii, "size(pii_spans)", 0, 1, 1),
}


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.selectExpr(
        "*",
        "map(1, 2) AS `a.b`",
        "null AS nothing",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
    )


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    operator, output_expr, for_empty, for_duplicate, for_long = CASES[name]
    docs = table(spark, ROWS)
    result_df = operator(docs)
    assert result_df.columns[: len(docs.columns)] == docs.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    rows = result_df.selectExpr(
        "doc_id", output_expr, "concat(row_key, key, result, marks, language, size)"
    ).collect()
    expected = [
        (1, for_empty),
        (2, for_empty),
        (None, for_duplicate),
        (None, for_duplicate),
        (2, for_long),
    ]
    assert Counter(map(tuple, rows)) == Counter((*row, "mine" * 6) for row in expected)


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_no_rows(spark, name):
    assert CASES[name][0](table(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["licenses", "decontamination", "rules"])
def test_native_operators_use_no_python_udfs(spark, tables, name, capsys):
    CASES[name][0](spark.read.parquet(f"{tables}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("EvalPython", "MapIn", "Cartesian", "NestedLoop")
    )
    assert name == "decontamination" or "Exchange" not in plan
