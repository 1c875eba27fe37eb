"""Queries for cleaning the review export: individual steps, the full pipeline and reports on rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thumbscale.functions import parsing
from thumbscale.functions.banding import rescale
from thumbscale.operators import cleaning, quality
from thumbscale.operators.versions import compare_deduplicated_tables
from thumbscale.sources.tables import load
from thumbscale.spec import POSITIONAL_SPEC, TABLE_SPEC


def _load_raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "raw_reviews")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the four study columns by their position in the export, as unparsed strings."""
    roles = ("outcome", "second_exposure", "exposure", "measure")
    positions = dict(zip(roles, POSITIONAL_SPEC.columns, strict=True))
    return cleaning.project(
        _load_raw_reviews(spark, tables_dir), {"seq": "seq", **positions}
    )


def valid_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows whose outcome and channel flags are both exactly ``True`` or ``False``."""
    flag_cols = [TABLE_SPEC.outcome, TABLE_SPEC.exposure]
    return cleaning.filter_valid_flags(
        _load_raw_reviews(spark, tables_dir), flag_cols
    ).select("seq", *flag_cols)


def encode_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each valid outcome as 1 or 0."""
    valid_df = cleaning.filter_valid_flags(
        _load_raw_reviews(spark, tables_dir), [TABLE_SPEC.outcome]
    )
    return valid_df.select("seq", parsing.indicator(TABLE_SPEC.outcome).alias("rec"))


def parse_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse playtime into exact and truncated minutes, or null if it is not a finite number."""
    whole_mins = parsing.truncate_to_bigint("mins").alias("whole_mins")
    return cleaning.cast_study_columns(_load_raw_reviews(spark, tables_dir)).select(
        "seq", "mins", whole_mins
    )


def nonnegative_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows with non-negative playtime, regardless of their flags."""
    return cleaning.filter_valid_measure(
        cleaning.cast_study_columns(_load_raw_reviews(spark, tables_dir))
    ).select("seq", "mins")


def measure_in_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each row's playtime to fractional hours."""
    return cleaning.cast_study_columns(_load_raw_reviews(spark, tables_dir)).select(
        "seq", rescale("mins").alias("hours")
    )


def band_left_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each row a left-closed playtime band, or null if the playtime is unparseable or negative."""
    return cleaning.cast_study_columns(_load_raw_reviews(spark, tables_dir)).select(
        "seq", "mins", "band"
    )


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validated, typed and banded reviews used for all rates and statistical tests."""
    hours = rescale("mins").alias("hours")
    return cleaning.clean(_load_raw_reviews(spark, tables_dir)).select(
        "seq",
        "review_id",
        "app_id",
        "rec",
        "received_for_free",
        "store_purchase",
        "mins",
        hours,
        "band",
    )


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the loaded rows and the clean rows."""
    return quality.record_counts(_load_raw_reviews(spark, tables_dir)).select(
        "n_loaded", "n_clean"
    )


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the class distribution of the clean reviews: recommended versus not recommended."""
    return quality.class_balance(_load_raw_reviews(spark, tables_dir))


def band_right_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rates by channel using right-closed bands in hours, keeping reviews without a valid playtime."""
    return quality.right_closed_rates(_load_raw_reviews(spark, tables_dir))


def rule_variant_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the reviews that the three playtime rules drop or band differently."""
    return quality.compare_banding_rules(_load_raw_reviews(spark, tables_dir))


def rejected_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each raw value that fails validation."""
    return quality.profile_rejected_values(_load_raw_reviews(spark, tables_dir))


def dropped_rows_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute worst-case bounds on the effect, given the reviews dropped for an invalid outcome."""
    return quality.unknown_outcome_bounds(_load_raw_reviews(spark, tables_dir))


def repeated_review_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the effect before and after deduplicating reviews."""
    return compare_deduplicated_tables(_load_raw_reviews(spark, tables_dir))
