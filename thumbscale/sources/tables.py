"""Schemas and readers for the store's Parquet tables, each stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    # The review export, parsed into fields but not validated. ``seq`` is a row's unique position in the export.
    "raw_reviews": """
        seq bigint, app_id bigint, app_name string, review_id bigint, lang string, body string,
        created_at timestamp_ntz, updated_at timestamp_ntz, recommended string,
        votes_helpful bigint, votes_funny bigint, vote_score double, comment_count bigint,
        store_purchase string, received_for_free string, early_access string,
        author_id bigint, games_owned bigint, profile_reviews bigint,
        playtime_total double, playtime_recent double, playtime_at_review string, last_played timestamp_ntz
    """,
    # New and edited reviews. A redelivered event is an exact duplicate, including its ``event_id``.
    "review_feed": """
        event_id bigint, received_at timestamp_ntz, review_id bigint, app_id bigint, author_id bigint, lang string,
        created_at timestamp_ntz, updated_at timestamp_ntz,
        recommended string, store_purchase string, received_for_free string, playtime_at_review string
    """,
    # Archived CSV exports, one row per physical line.
    "export_lines": "line_id bigint, file_id bigint, line_text string",
    # Fragments of exports with malformed quoting, one row per physical line.
    "export_fragments": "line_id bigint, fragment_id bigint, line_text string",
    # Pre-aggregated counts from external sources.
    "study_counts": """
        count_id bigint, study_id bigint, band string, received_for_free string, positive bigint, total bigint
    """,
    # The game catalog.
    "games": "app_id bigint, app_name string, genres array<string>, release_date date",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data using the named table's schema, if known, to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load the named table from ``tables_dir``."""
    return read_table(spark, table_path(tables_dir, name), name)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)
