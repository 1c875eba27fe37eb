"""Compare every query that has an exact result with its DuckDB reference SQL on edge-case data."""

from importlib import import_module

import pyarrow.parquet as pq
import pytest

from tests.comparison import TABLES, assert_matches_sql
from thumbscale.plans import exports, exports_sql, rates_sql
from thumbscale.plans.catalog import all_queries

QUERIES = all_queries()

SHARED_SQL = {
    "csv_scan_parallel": exports_sql.WELL_FORMED_RECORDS,
    "csv_scan_multiline": exports_sql.WELL_FORMED_RECORDS,
    "csv_scan_linewise": exports_sql.WELL_FORMED_LINES,
    "rate_by_channel_sql": rates_sql.RATE_BY_CHANNEL,
}

# These queries use sampling, sketches or model fitting, report cluster metrics, or parse malformed quoting.
# Each is tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_authors",
    "approx_playtime_quantiles",
    "balanced_sample",
    "bootstrap_difference",
    "count_any_export",
    "fragment_salvage",
    "game_author_fixed_effects",
    "individual_effect_model",
    "ingest_audit",
    "learned_playtime_bands",
    "logistic_adjusted_effect",
    "propensity_weights",
    "random_sample_sensitivity",
    "recommendation_model",
    "shrunk_game_effects",
    "stratified_permutation_test",
}

# Queries that must return rows even on empty input, or that inspect their input before building a plan.
EMPTY_INPUT_SPECIAL_CASES = (
    "bias_test_by_band",
    "bias_test_purchase",
    "block_sensitivity",
    "class_balance",
    "export_column_profile",
    "hours_study_from_files",
    "pooled_odds_ratio",
    "prefix_sensitivity",
    "prefix_subset",
    "raked_difference",
    "retention_counters",
    "review_upsert",
    "sign_settling_point",
    "study_rates_multiline",
    "within_author_difference",
)


def get_reference_sql(name: str) -> str:
    return SHARED_SQL.get(name) or getattr(
        import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def empty_tables(data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, awkward_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), get_reference_sql(name), awkward_tables
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_SPECIAL_CASES)
def test_query_matches_reference_sql_on_empty_input(spark, empty_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_tables), get_reference_sql(name), empty_tables
    )


def test_read_mode_audit_matches_reference_sql(spark, awkward_tables):
    counts_df = exports.ingest_audit(spark, awkward_tables).drop("scan_partitions")
    assert_matches_sql(counts_df, exports_sql.READ_MODE_COUNTS, awkward_tables)
