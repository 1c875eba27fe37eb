"""Recommendation rates for clean reviews, where ``n`` counts all reviews and ``pos`` counts those that recommend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
)

from thumbscale.functions.banding import power_of_two_bin
from thumbscale.functions.columns import ColumnOrName
from thumbscale.functions.exact import rounded_ratio
from thumbscale.functions.parsing import format_flag
from thumbscale.functions.statistics import wilson_interval
from thumbscale.operators.ordering import RANGE, with_row_number, with_range_id
from thumbscale.operators.totals import sum_by_group, with_subtotals
from thumbscale.session import checkpoint
from thumbscale.spec import ALL

COUNT_COLUMNS = ("n", "pos")
RATE_PLACES = 4
REVIEWS_VIEW = "reviews"

_CHANNEL_RATES_SQL = """
    SELECT received_for_free, count(*) AS n, sum(rec) AS pos,
           (20000 * sum(rec) + count(*)) div (2 * count(*)) / 10000 AS rate
    FROM IDENTIFIER(:view)
    GROUP BY received_for_free
"""


def count_outcomes(
    df: DataFrame, by: Sequence[ColumnOrName], outcome: str = "rec"
) -> DataFrame:
    """Count rows (``n``) and positive outcomes (``pos``) for each observed group."""
    return df.groupBy(*by).agg(count("*").alias("n"), F.sum(outcome).alias("pos"))


def with_rate(counts: DataFrame) -> DataFrame:
    """Add ``rate``: ``pos / n`` rounded half up to four decimals, or null if ``n`` is zero."""
    return counts.withColumn("rate", rounded_ratio(col("pos"), col("n"), RATE_PLACES))


def rates(df: DataFrame, by: Sequence[ColumnOrName], outcome: str = "rec") -> DataFrame:
    """Compute ``n``, ``pos`` and ``rate`` for each observed group."""
    return with_rate(count_outcomes(df, by, outcome))


def study_reports(reviews: DataFrame) -> DataFrame:
    """Build the five study reports in a single scan, sorted by report, band and flag.

    The reports are ``total``, ``channel``, ``band``, ``band_channel`` and ``purchase``. ``flag`` holds the channel,
    except in ``purchase``, where it holds the store purchase flag and rows with an invalid flag are excluded.
    """

    def build_group_key(report: str, band: Column, flag: Column) -> Column:
        return struct(
            lit(report).alias("report"), band.alias("band"), flag.alias("flag")
        )

    all_label = lit(ALL)
    band = col("band")
    channel = format_flag("received_for_free")
    groups = array(
        build_group_key("total", all_label, all_label),
        build_group_key("channel", all_label, channel),
        build_group_key("band", band, all_label),
        build_group_key("band_channel", band, channel),
        build_group_key("purchase", all_label, format_flag("store_purchase")),
    )
    # There are at most six rows per band, so use a single partition to avoid further shuffles.
    base_counts = count_outcomes(
        reviews, ["band", "received_for_free", "store_purchase"]
    ).repartition(1)
    keys = ["report", "band", "flag"]
    return with_rate(
        sum_by_group(
            base_counts.select(inline(groups), *COUNT_COLUMNS).dropna(),
            keys,
            COUNT_COLUMNS,
        )
    ).orderBy(*keys)


def rate_cube(reviews: DataFrame) -> DataFrame:
    """Compute a cube of rates by band, channel and store purchase. Unparseable purchase flags appear as ``invalid``."""
    dimensions = ["band", "received_for_free", "store_purchase"]
    labelled_counts = count_outcomes(reviews, dimensions).withColumns(
        {
            "received_for_free": format_flag("received_for_free"),
            "store_purchase": coalesce(format_flag("store_purchase"), lit("invalid")),
        }
    )
    return with_rate(with_subtotals(labelled_counts, dimensions, COUNT_COLUMNS))


def rate_curve(reviews: DataFrame) -> DataFrame:
    """Compute unrounded rates with 95% Wilson intervals per channel and power-of-two playtime bin."""
    bin_counts = count_outcomes(
        reviews, [power_of_two_bin("mins").alias("from_mins"), "received_for_free"]
    )
    pos, n = col("pos"), col("n")
    low, high = wilson_interval(pos, n)
    return bin_counts.withColumns({"rate": pos / n, "low": low, "high": high})


def ordered_game_rates(reviews: DataFrame) -> DataFrame:
    """Compute rates per game, band and channel, with global row numbers for two sort orders.

    ``place`` is ordered by game, band and channel; ``place_by_channel`` by game, channel and band.
    """
    keys = ["app_id", "band", "received_for_free"]
    ranked = with_row_number(
        with_range_id(checkpoint(rates(reviews, keys)), "app_id"), keys
    )
    # A game never spans ranges, so each range covers the same row numbers in both sort orders.
    channel_window = Window.partitionBy(RANGE).orderBy(
        "app_id", "received_for_free", "band"
    )
    range_offset = F.min("place").over(Window.partitionBy(RANGE)) - 1
    return ranked.withColumn(
        "place_by_channel", range_offset + row_number().over(channel_window)
    ).drop(RANGE)


def register_reviews_view(reviews: DataFrame, view_name: str = REVIEWS_VIEW) -> None:
    """Register clean reviews as a Spark SQL temporary view."""
    reviews.createOrReplaceTempView(view_name)


def channel_rates_in_sql(
    spark: SparkSession, view_name: str = REVIEWS_VIEW
) -> DataFrame:
    """Query rates by channel from a registered view using Spark SQL."""
    return spark.sql(_CHANNEL_RATES_SQL, args={"view": view_name})
