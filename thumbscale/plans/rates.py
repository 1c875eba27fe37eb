"""Recommendation rates and playtime statistics for the clean reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from thumbscale.operators import rates, sketches
from thumbscale.operators.contingency import build_contingency_tables
from thumbscale.operators.playtime import channel_balance
from thumbscale.operators.scores import score_inflation
from thumbscale.plans.inputs import load_reviews
from thumbscale.session import new_output_path
from thumbscale.sources.snapshots import Snapshots


def rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute recommendation rates for free and paid copies."""
    return rates.rates(load_reviews(spark, tables_dir), ["received_for_free"])


def rate_by_band_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute recommendation rates for free and paid copies in each playtime band."""
    return rates.rates(load_reviews(spark, tables_dir), ["band", "received_for_free"])


def rate_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the recommendation rate in each playtime band."""
    return rates.rates(load_reviews(spark, tables_dir), ["band"])


def rate_by_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute recommendation rates for store purchases and external keys."""
    return rates.rates(
        load_reviews(spark, tables_dir).filter(isnotnull("store_purchase")),
        ["store_purchase"],
    )


def rate_by_channel_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rates by channel with Spark SQL. The ``reviews`` view remains registered afterwards."""
    rates.register_reviews_view(load_reviews(spark, tables_dir))
    return rates.channel_rates_in_sql(spark)


def rate_cube(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a cube of rates by band, channel and store purchase, including all subtotals."""
    table = Snapshots(spark, output or new_output_path(spark, "rate-cube"))
    return table.publish(rates.rate_cube(load_reviews(spark, tables_dir)))


def ordered_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each game's rates by band and channel, with row numbers in band-first and channel-first order."""
    return rates.ordered_game_rates(load_reviews(spark, tables_dir))


def playtime_rate_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each channel's rate in log2 playtime bins, with confidence intervals."""
    return rates.rate_curve(load_reviews(spark, tables_dir))


def playtime_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare playtime at review for free and paid copies. The imbalance is why the study controls for playtime."""
    return channel_balance(load_reviews(spark, tables_dir))


def store_score_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much free copies change each game's store score and rank."""
    return score_inflation(
        build_contingency_tables(load_reviews(spark, tables_dir), ["app_id"])
    )


def approx_playtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate playtime percentiles per game and channel, for choosing or checking band edges."""
    return sketches.playtime_quantiles(load_reviews(spark, tables_dir))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate the distinct author count for each cell of the rate table and for its totals."""
    return sketches.distinct_authors(load_reviews(spark, tables_dir))
