"""Deduplicate edited and redelivered reviews by selecting the latest version of each.

Versions are ordered by ``updated_at``, with null treated as oldest. Ties go to the feed over the export, and then to
the later event or export row. Validity does not affect the order, so an invalid edit removes a review from the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    to_date,
    when,
)

from thumbscale.operators.cleaning import KEPT, clean, validate
from thumbscale.operators.contingency import build_band_tables, with_difference
from thumbscale.operators.rates import COUNT_COLUMNS, with_rate
from thumbscale.operators.totals import sum_by_group
from thumbscale.spec import PLAYTIME_LABELS

# Tie-breaking relies on these values sorting in order of precedence: "export" < "feed".
EXPORT, FEED = "export", "feed"
PRECEDENCE_COLUMNS = ("updated_at", "origin", "origin_id")

VERSION_SCHEMA = (
    "review_id bigint, origin string, origin_id bigint, app_id bigint, updated_at timestamp_ntz, "
    "recommended string, store_purchase string, received_for_free string, playtime_at_review string"
)
_CONTENT_COLUMNS = (
    "app_id",
    "updated_at",
    "recommended",
    "store_purchase",
    "received_for_free",
    "playtime_at_review",
)


def export_versions(export_df: DataFrame) -> DataFrame:
    """Project review export rows to ``VERSION_SCHEMA``."""
    return export_df.select(
        "review_id",
        lit(EXPORT).alias("origin"),
        col("seq").alias("origin_id"),
        *_CONTENT_COLUMNS,
    )


def feed_versions(feed_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project review feed events to ``VERSION_SCHEMA``, followed by any ``extra_cols``."""
    origin_id = col("event_id").alias("origin_id")
    return feed_df.select(
        "review_id",
        lit(FEED).alias("origin"),
        origin_id,
        *_CONTENT_COLUMNS,
        *extra_cols,
    )


def latest(
    versions: DataFrame, precedence: Sequence[str] = PRECEDENCE_COLUMNS
) -> DataFrame:
    """Return the latest row for each review, ordered by the ``precedence`` columns.

    Partial aggregation runs before the shuffle, so a review with millions of duplicates does not cause skew.
    """
    fields = [
        *precedence,
        *(name for name in versions.columns if name not in ("review_id", *precedence)),
    ]
    latest_versions = versions.groupBy("review_id").agg(
        F.max(struct(*fields)).alias("winner")
    )
    return latest_versions.select("review_id", "winner.*").select(*versions.columns)


def _with_cell(versions: DataFrame) -> DataFrame:
    """Add ``cell``, the version's contingency table cell (band, channel and outcome), or null if it is invalid."""
    cell = when(col("status") == KEPT, struct("band", "received_for_free", "rec"))
    return validate(versions).withColumn("cell", cell)


def compare_deduplicated_tables(export_df: DataFrame) -> DataFrame:
    """Build the 2x2 tables per band before (``every_row``) and after (``latest_version``) deduplication."""
    projected = _with_cell(export_df).select("review_id", "updated_at", "seq", "cell")
    deduplicated = latest(projected, precedence=["updated_at", "seq"]).filter(
        isnotnull("cell")
    )
    combined = deduplicated.select(
        lit("latest_version").alias("basis"), "cell.*"
    ).unionByName(
        clean(export_df).select(
            lit("every_row").alias("basis"), "band", "received_for_free", "rec"
        )
    )
    return with_difference(build_band_tables(combined, ["basis"]))


def delivery_day() -> Column:
    """Return the date on which a feed event was first received, aliased to ``as_of``."""
    return to_date("received_at").alias("as_of")


def daily_changes(export_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compute the ``n`` and ``pos`` deltas per delivery day, band and channel. Export rows have a null ``as_of``.

    When a review's current version changes, the new version's cell is incremented and the previous version's cell
    is decremented. This avoids recounting the full table for each day.
    """
    versions = export_versions(export_df).unionByName(
        feed_versions(feed_df, delivery_day()), allowMissingColumns=True
    )
    latest_per_day = (
        _with_cell(versions)
        .groupBy("review_id", "as_of")
        .agg(F.max(struct(*PRECEDENCE_COLUMNS, "cell")).alias("version"))
    )
    # Each window partition has at most one row per day, however often the review is edited.
    prior_days_window = (
        Window.partitionBy("review_id")
        .orderBy("as_of")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    upserts = latest_per_day.withColumn(
        "replaced", F.max("version").over(prior_days_window)
    ).filter(isnull("replaced") | (col("version") > col("replaced")))
    cell_deltas = stack(
        lit(2), col("version.cell"), lit(1), col("replaced.cell"), lit(-1)
    ).alias("cell", "n")
    deltas = (
        upserts.select("as_of", cell_deltas)
        .filter(isnotnull("cell"))
        .select(
            "as_of",
            "cell.band",
            "cell.received_for_free",
            "n",
            (col("n") * col("cell.rec")).alias("pos"),
        )
    )
    zero_deltas = (
        feed_df.select(delivery_day())
        .distinct()
        .withColumn("band", explode(lit(list(PLAYTIME_LABELS))))
        .withColumn("received_for_free", explode(lit([False, True])))
        .withColumns({name: lit(0) for name in COUNT_COLUMNS})
    )
    return sum_by_group(
        deltas.unionByName(zero_deltas),
        ["as_of", "band", "received_for_free"],
        COUNT_COLUMNS,
    )


def accumulate_daily_changes(deltas: DataFrame) -> DataFrame:
    """Compute end-of-day rates by band and channel from running totals of :func:`daily_changes`."""
    cumulative_window = Window.partitionBy("band", "received_for_free").orderBy(
        asc_nulls_first("as_of")
    )
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in COUNT_COLUMNS}
    )
    return with_rate(running_totals.filter(isnotnull("as_of") & (col("n") > 0)))
