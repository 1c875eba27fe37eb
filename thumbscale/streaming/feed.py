"""Streaming jobs over the review feed, a Parquet directory whose events may be late, out of order or duplicated.

Events can arrive years late and must still be counted, so none of these jobs sets a watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    struct,
    to_date,
    when,
)

from thumbscale.functions.statistics import CELLS, get_contingency_table
from thumbscale.operators.cleaning import KEPT, clean, validate
from thumbscale.operators.contingency import build_contingency_tables, with_chi2_test
from thumbscale.operators.rates import with_rate
from thumbscale.operators.scores import with_scores
from thumbscale.operators.totals import sum_by_group, with_subtotals
from thumbscale.sources.tables import SCHEMAS
from thumbscale.spec import TABLE_SPEC
from thumbscale.streaming.job import StreamJob
from thumbscale.streaming.versions import compute_cell_deltas

WINDOW_DAYS = 7
LATE_AFTER_HOURS = 24

_EVENT_SCHEMA = (
    "event_id bigint, received_at timestamp_ntz, review_id bigint, app_id bigint, author_id bigint, lang string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, status string"
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, no matter how late a duplicate arrives. Only the ids are kept in state.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the shuffle. Otherwise,
    all copies of an event redelivered millions of times would be sent to a single task.
    """
    return events.mapInArrow(_deduplicate_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["event_id"].to_numpy(), return_index=True)[1])


class FeedJob(StreamJob):
    """Base class for streaming jobs that read the review feed."""

    def events(self) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS["review_feed"]).options(
            **self.source_options
        )
        return reader.parquet(self.source, recursiveFileLookup=True)


class CleanAndQuarantine(FeedJob):
    """Appends each event exactly once to either the typed clean table or, with raw values and status, quarantine."""

    def stream(self) -> DataFrame:
        return validate(
            deduplicate_events(self.events()).withColumn(
                "raw", struct(*TABLE_SPEC.columns)
            )
        )

    def write(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        is_valid = col("status") == KEPT
        routing_columns = {
            "table": when(is_valid, "clean").otherwise("quarantine"),
            "raw": when(~is_valid, col("raw")),
        }
        batch_df.withColumns(routing_columns).write.partitionBy("table").parquet(path)

    def clean(self) -> DataFrame:
        typed_schema = "rec int, received_for_free boolean, store_purchase boolean, mins double, band string"
        return self.snapshots.appended(
            f"{_EVENT_SCHEMA}, {typed_schema}", "table=clean"
        )

    def quarantine(self) -> DataFrame:
        raw_schema = ", ".join(f"{name} string" for name in TABLE_SPEC.columns)
        quarantined = self.snapshots.appended(
            f"{_EVENT_SCHEMA}, raw struct<{raw_schema}>", "table=quarantine"
        )
        return quarantined.select("*", "raw.*").drop("raw")

    def result(self) -> DataFrame:
        all_events = self.clean().unionByName(
            self.quarantine().drop(*TABLE_SPEC.columns), allowMissingColumns=True
        )
        return all_events.select("event_id", "review_id", "status", "rec", "band")


class BiasMonitor(FeedJob):
    """Runs the chi-squared test per band and overall on all valid events so far. Edits count as separate events."""

    output_mode = "complete"

    def stream(self) -> DataFrame:
        events = clean(self.events()).select(
            "event_id", "band", "received_for_free", "rec"
        )
        return build_contingency_tables(deduplicate_events(events), ["band"])

    def write(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        with_chi2_test(with_subtotals(batch_df, ["band"], CELLS)).write.parquet(path)

    def result(self) -> DataFrame:
        return self.snapshots.latest(
            "band string, a bigint, b bigint, c bigint, d bigint, diff_pp double, chi2 double, p double"
        )


class WindowRates(FeedJob):
    """Computes each channel's rate over seven-day sliding windows of ``updated_at`` that start every midnight.

    Events received more than 24 hours after their ``updated_at`` are counted in ``n_late`` and excluded from the rate.
    """

    output_mode = "complete"

    def stream(self) -> DataFrame:
        late_cutoff = col("updated_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
        events = clean(self.events().filter(isnotnull("updated_at"))).select(
            "event_id",
            "received_for_free",
            "rec",
            to_date("updated_at").alias("day"),
            (col("received_at") > late_cutoff).alias("late"),
        )
        # Keep daily counts in state. Exploding those into windows is cheaper than exploding every event.
        is_late = col("late")
        return (
            deduplicate_events(events)
            .groupBy("day", "received_for_free")
            .agg(
                count_if(~is_late).alias("n"),
                count_if(~is_late & (col("rec") == 1)).alias("pos"),
                count_if(is_late).alias("n_late"),
            )
        )

    def write(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        windows = batch_df.withColumn(
            "window_start", explode(sequence(date_sub("day", WINDOW_DAYS - 1), "day"))
        )
        with_rate(
            sum_by_group(
                windows, ["window_start", "received_for_free"], ["n", "pos", "n_late"]
            )
        ).write.parquet(path)

    def result(self) -> DataFrame:
        return self.snapshots.latest(
            "window_start date, received_for_free boolean, n bigint, pos bigint, n_late bigint, rate double"
        )


class CurrentScores(FeedJob):
    """Computes each game's score with and without free copies, using only the current version of each review.

    Current versions are kept in keyed state. Each batch increments the counts for new versions and decrements them
    for the versions they replace.
    """

    def stream(self) -> DataFrame:
        return compute_cell_deltas(self.events())

    def write(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        deltas = build_contingency_tables(batch_df, ["app_id"], weight="weight")
        with_scores(
            self.added_to_previous(deltas, batch_id, CELLS).filter(
                get_contingency_table().n > 0
            )
        ).write.parquet(path)

    def result(self) -> DataFrame:
        return self.snapshots.latest(
            "app_id bigint, n bigint, n_free bigint, shown_score double, paid_score double"
        )
