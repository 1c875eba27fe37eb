"""Check executed query plans for the properties that keep queries fast on large inputs."""

import re

import pytest

from tests.builders import record, write_export
from thumbscale.plans.catalog import all_queries
from thumbscale.session import settings
from thumbscale.sources.csv_files import read_csv

QUERIES = all_queries()


def get_executed_plan(spark, df) -> str:
    df.collect()
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = df._jdf.queryExecution().executedPlan().toString().replace("\n,", ",")
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(?:\1 {3}.*\n?)*",
        "",
        plan,
        flags=re.MULTILINE,
    )


def test_bias_query_prunes_columns_pushes_down_filters_and_parses_once(spark, tables):
    plan = get_executed_plan(spark, QUERIES["bias_test_by_band"](spark, tables))
    assert (
        "ReadSchema: struct<recommended:string,received_for_free:string,playtime_at_review:string>"
        in plan
    )
    assert (
        "PushedFilters: [In(recommended, [False,True]), In(received_for_free, [False,True])]"
        in plan
    )
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "name",
    [
        "attribute_association",
        "bias_by_game",
        "clustered_difference_error",
        "difference_decomposition",
        "leave_one_game_out",
        "pooled_odds_ratio",
        "strongest_subgroups",
    ],
)
def test_totals_use_single_scan_and_no_python_operators(spark, tables, name):
    plan = get_executed_plan(spark, QUERIES[name](spark, tables))
    assert len(re.findall(r"FileScan parquet \[[^\]]*playtime_at_review", plan)) == 1
    assert "body" not in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "counted_strata_tests",
        "ordered_rates",
        "playtime_decile_bias",
        "playtime_matched_pairs",
    ],
)
def test_windows_are_partitioned_by_key_range(spark, tables, name):
    plan = get_executed_plan(spark, QUERIES[name](spark, tables))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all("key_range" in window for window in windows)


def test_parallel_reader_rescans_once_prunes_fields_and_shuffles_only_boundary_lines(
    spark, tmp_path
):
    path = write_export(tmp_path / "1.csv", [record(body="a\nb\nc")] * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        plan = get_executed_plan(
            spark, read_csv(spark, path, "parallel", fields=["recommended", 21])
        )
    (shuffle,) = re.findall(r"(?<!Reused)(?<!Broadcast)Exchange .*", plan)
    assert "line_no" in shuffle
    assert (
        plan.count("FileScan text") == 1
        and "FileScan" not in plan[plan.index(shuffle) :]
    )
    assert (
        set(re.findall(r"field_\d+", plan)) == {"field_8", "field_21"}
        and "from_csv" not in plan
    )


@pytest.mark.parametrize("mode", ["parallel", "multiline"])
def test_records_are_detected_in_python_and_fields_extracted_in_jvm(
    spark, tmp_path, mode
):
    path = write_export(tmp_path / "1.csv", [record(body="a\nb\nc")])
    plan = get_executed_plan(spark, read_csv(spark, path, mode))
    python_nodes = re.findall(r"MapInArrow .*", plan)
    assert python_nodes and not any("field" in node for node in python_nodes)
    assert plan.count("regexp_extract_all") == 1
