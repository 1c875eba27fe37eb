"""Incrementally update stored tables with new and edited reviews from the feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    timestamp_diff,
    when,
)

from thumbscale.operators.versions import (
    accumulate_daily_changes,
    daily_changes,
    delivery_day,
    export_versions,
    feed_versions,
)
from thumbscale.session import broadcast_if_small, checkpoint
from thumbscale.sources.review_table import ReviewTable
from thumbscale.sources.snapshots import Snapshots

DAILY_RATES_SCHEMA = "as_of date, band string, received_for_free boolean, n bigint, pos bigint, rate double"
_INPUT_SIZES_SCHEMA = "as_of date, size bigint"


def upsert_reviews(
    export_df: DataFrame, feed_df: DataFrame, path: str, n_batches: int = 3
) -> ReviewTable:
    """Upsert the feed into the review table at ``path``, creating the table from the export if it does not exist.

    The feed is split into ``n_batches`` equal arrival-time intervals, each committed separately. An interrupted run
    keeps its committed batches, and reruns are idempotent.
    """
    table = ReviewTable(export_df.sparkSession, path)
    if not table.exists():
        table.create(export_versions(export_df))

    arrival_ts = timestamp_diff(
        "second", lit("1970-01-01").cast("timestamp_ntz"), col("received_at")
    )
    min_ts, max_ts = feed_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    if min_ts is not None:
        batch_col = floor((arrival_ts - min_ts) * n_batches / (max_ts - min_ts + 1))
        for batch_id in range(n_batches):
            table.merge(feed_versions(feed_df.filter(batch_col == batch_id)))
    return table


def refresh_daily_rates(
    export_df: DataFrame, feed_df: DataFrame, path: str
) -> DataFrame:
    """Append missing delivery days to the rate table at ``path`` and return the full table.

    Stored days are immutable. New days are normally computed incrementally from the last stored day, using only the
    affected reviews. If late events have arrived for a stored day, or the export's row count has changed, the new
    days are computed from the full history instead, so that stale counts do not propagate.
    """
    table = Snapshots(export_df.sparkSession, path)
    stored_df = table.appended(DAILY_RATES_SCHEMA, "rates")
    counts_df = checkpoint(_count_input_rows(export_df, feed_df))
    # Safe to collect: both DataFrames have one row per calendar day.
    counts = dict(counts_df.collect())
    previous_counts = dict(table.latest(_INPUT_SIZES_SCHEMA, "inputs").collect())
    new_days = counts.keys() - previous_counts.keys() - {None}
    if not new_days:
        return stored_df

    last_day = max(previous_counts.keys() - {None}, default=None)
    if (
        last_day is not None
        and last_day < min(new_days)
        and previous_counts.items() <= counts.items()
    ):
        changes_df = _get_changes_since(export_df, feed_df, stored_df, last_day)
    else:
        changes_df = daily_changes(export_df, feed_df)
    snapshot_dir = table.begin()
    accumulate_daily_changes(changes_df).join(
        stored_df, "as_of", "left_anti"
    ).write.parquet(f"{snapshot_dir}/rates")
    # The next run uses these counts to check that the last day's rates are up to date. A run that only backfills
    # earlier days cannot guarantee that, so it stores nulls to force a full recompute of the next new days.
    verified_size = when(lit(last_day is None or last_day < max(new_days)), col("size"))
    counts_df.withColumn("size", verified_size).write.parquet(f"{snapshot_dir}/inputs")
    table.commit(snapshot_dir)
    return table.appended(DAILY_RATES_SCHEMA, "rates")


def _count_input_rows(export_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Count distinct events per delivery day, and add the export's row count under a null day."""
    event_counts_df = feed_df.groupBy(delivery_day()).agg(
        count_distinct("event_id").alias("size")
    )
    return event_counts_df.unionByName(
        export_df.agg(count("*").alias("size")), allowMissingColumns=True
    )


def _get_changes_since(
    export_df: DataFrame, feed_df: DataFrame, stored_df: DataFrame, last_day: date
) -> DataFrame:
    """Return the stored counts for ``last_day`` together with the :func:`daily_changes` for later days."""
    ids_df = broadcast_if_small(
        checkpoint(
            feed_df.filter(delivery_day() > last_day).select("review_id").distinct()
        )
    )
    changes_df = daily_changes(
        export_df.join(ids_df, "review_id", "semi"),
        feed_df.join(ids_df, "review_id", "semi"),
    )
    day = col("as_of")
    return changes_df.filter(day > last_day).unionByName(
        stored_df.filter(day == last_day).drop("rate")
    )
