"""Incremental batch and streaming jobs that update the study as reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thumbscale.jobs.refresh import refresh_daily_rates, upsert_reviews
from thumbscale.plans.inputs import export_files
from thumbscale.session import new_output_path
from thumbscale.sources.tables import load, table_path
from thumbscale.streaming.exports import ExportRates
from thumbscale.streaming.feed import (
    BiasMonitor,
    CleanAndQuarantine,
    CurrentScores,
    FeedJob,
    WindowRates,
)


def review_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the exported reviews and return the stored table of each review's latest version."""
    export = load(spark, tables_dir, "raw_reviews")
    feed = load(spark, tables_dir, "review_feed")
    return upsert_reviews(
        export, feed, output or new_output_path(spark, "current-reviews")
    ).read()


def rate_table_refresh(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh and return the stored rates by band and channel as of each feed arrival date."""
    export = load(spark, tables_dir, "raw_reviews")
    feed = load(spark, tables_dir, "review_feed")
    return refresh_daily_rates(
        export, feed, output or new_output_path(spark, "daily-rates")
    )


def stream_export_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all archived export files and return the final rates by band and channel."""
    return ExportRates(
        spark, export_files(spark, tables_dir), new_output_path(spark, "stream")
    ).catch_up()


def _run_feed_job(
    job: type[FeedJob], spark: SparkSession, tables_dir: str, output: str | None
) -> DataFrame:
    return job(
        spark,
        table_path(tables_dir, "review_feed"),
        output or new_output_path(spark, "stream"),
    ).catch_up()


def stream_clean_quarantine(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Return the deduplicated feed events as written to the clean and quarantine tables."""
    return _run_feed_job(CleanAndQuarantine, spark, tables_dir, output)


def stream_bias_monitor(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stratified test results published after the last feed event."""
    return _run_feed_job(BiasMonitor, spark, tables_dir, output)


def stream_window_rates(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compute free and paid rates in sliding seven-day event-time windows, counting late feed events separately."""
    return _run_feed_job(WindowRates, spark, tables_dir, output)


def stream_current_scores(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each game's current score with and without free copies, using the latest version of each review."""
    return _run_feed_job(CurrentScores, spark, tables_dir, output)
