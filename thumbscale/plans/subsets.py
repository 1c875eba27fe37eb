"""Sensitivity of the results to analysing only a contiguous subset or a random sample of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thumbscale.operators import sampling, subsets
from thumbscale.plans.inputs import load_reviews
from thumbscale.session import new_output_path
from thumbscale.sources.snapshots import Snapshots
from thumbscale.sources.tables import load
from thumbscale.spec import TABLE_SPEC

MAX_SUBSET_ROWS = 1_000_000


def prefix_subset(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the first 20% of the export, up to a million rows, with all columns.

    Returns only the row position, identifiers and study columns.
    """
    export = load(spark, tables_dir, "raw_reviews")
    subset = subsets.take_first_rows(
        export, lambda n_rows: min(MAX_SUBSET_ROWS, (n_rows + 4) // 5)
    )
    snapshot = Snapshots(spark, output or new_output_path(spark, "subset")).publish(
        subset
    )
    return snapshot.select("place", "seq", "review_id", "app_id", *TABLE_SPEC.columns)


def prefix_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether the effect changes sign between prefixes of the export and the full export."""
    return subsets.prefix_sensitivity(load(spark, tables_dir, "raw_reviews"))


def sign_settling_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the position in the export at which the sign of the cumulative effect stops changing."""
    return subsets.sign_settling_point(load(spark, tables_dir, "raw_reviews"))


def block_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chi-square test on each of 50 contiguous blocks of the export."""
    return subsets.block_sensitivity(load(spark, tables_dir, "raw_reviews"))


def random_sample_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how the effect varies across random samples, at sizes where contiguous subsets are misleading."""
    return sampling.sample_differences(load_reviews(spark, tables_dir))


def balanced_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a stratified random sample with equal numbers of free and paid reviews per game and band."""
    sample = sampling.balanced_sample(
        load_reviews(spark, tables_dir), ["app_id", "band"]
    )
    return sample.select("app_id", "band", "received_for_free", "draw_no", "seq", "rec")
