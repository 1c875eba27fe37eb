"""Tests for incremental and streaming jobs: arbitrary batching, out-of-order events and failure recovery."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_event, frame, raw_reviews, review
from tests.comparison import assert_matches_sql
from thumbscale.jobs.refresh import refresh_daily_rates
from thumbscale.operators.versions import export_versions, feed_versions
from thumbscale.plans import updates_sql
from thumbscale.session import settings
from thumbscale.sources.review_table import ReviewTable
from thumbscale.sources.tables import SCHEMAS, load

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}


def make_feed(spark, *events):
    return frame(spark, events, SCHEMAS["review_feed"])


def get_current_versions(table):
    return {
        row.review_id: (row.origin, row.origin_id) for row in table.read().collect()
    }


def test_small_merge_reads_only_affected_key_ranges(spark, tmp_path):
    table = ReviewTable(spark, str(tmp_path))
    table.create(export_versions(raw_reviews(spark, [review()] * 2000)))
    files = list(tmp_path.glob("base/*/rows/*/part-*"))
    unaffected_files = [
        file
        for file in files
        if min(pq.ParquetFile(file).read()["review_id"].to_pylist()) > 10
    ]
    # Corrupt these files so that the merge fails if it reads any of them.
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    changes_df = table.merge(
        feed_versions(make_feed(spark, *(make_event(i, i) for i in range(1, 11))))
    )
    assert [row.replaced.origin for row in changes_df.collect()] == ["export"] * 10
    assert len(unaffected_files) == len(files) - 1 > 5


def test_refresh_adds_new_days_and_preserves_existing_days(spark, tmp_path):
    export_df = raw_reviews(spark, [review()])

    def run_refresh(*events):
        rates_df = refresh_daily_rates(
            export_df, make_feed(spark, *events), str(tmp_path)
        )
        return sorted(rates_df.select("as_of", "n", "pos").collect())

    first_day = [make_event(1, 2, recommends=False)]
    assert (
        run_refresh(*first_day) == run_refresh(*first_day) == [(date(2021, 1, 1), 2, 1)]
    )

    third_day = [make_event(2, 1, 3, 3, recommends=False)]
    assert run_refresh(*first_day, *third_day)[1:] == [(date(2021, 1, 3), 2, 0)]

    late_event_and_fourth_day = [
        make_event(3, 3),
        make_event(4, 2, 4, 4, minutes="junk"),
    ]
    assert run_refresh(*first_day, *third_day, *late_event_and_fourth_day) == [
        (date(2021, 1, 1), 2, 1),
        (date(2021, 1, 3), 2, 0),
        (date(2021, 1, 4), 2, 1),
    ]

    events_with_backfill = [
        *first_day,
        *third_day,
        *late_event_and_fourth_day,
        make_event(5, 5, 2, 2),
    ]
    assert run_refresh(*events_with_backfill)[1] == (date(2021, 1, 2), 4, 3)
    assert run_refresh(*events_with_backfill, make_event(6, 6, 5, 5))[-1] == (
        date(2021, 1, 5),
        4,
        3,
    )


def test_incremental_refresh_matches_full_recompute(spark, awkward_tables, tmp_path):
    export = load(spark, awkward_tables, "raw_reviews")
    feed = load(spark, awkward_tables, "review_feed")
    refresh_daily_rates(export, feed.filter("month(received_at) = 1"), str(tmp_path))
    assert_matches_sql(
        refresh_daily_rates(export, feed, str(tmp_path)),
        updates_sql.RATE_TABLE_REFRESH,
        awkward_tables,
    )
