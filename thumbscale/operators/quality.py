"""Data quality reports on the rows rejected by cleaning and their potential impact on the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from thumbscale.functions.banding import band, rescale
from thumbscale.functions.columns import column
from thumbscale.functions.parsing import is_flag, parse_measure, truncate
from thumbscale.functions.statistics import (
    CELLS,
    get_contingency_table,
    rate_difference,
)
from thumbscale.operators.cleaning import (
    KEPT,
    VALIDATION_STATUSES,
    cast_study_columns,
    filter_valid_flags,
    filter_valid_measure,
    validate,
)
from thumbscale.operators.contingency import cell_counts
from thumbscale.operators.rates import COUNT_COLUMNS, count_outcomes, with_rate
from thumbscale.operators.totals import pad_missing_labels, with_subtotals
from thumbscale.spec import HOUR_BANDS, TABLE_SPEC, StudySpec, resolve_column_names

NO_BAND = "none"


def record_counts(raw_df: DataFrame, spec: StudySpec = TABLE_SPEC) -> DataFrame:
    """Return one row of counts: ``n_loaded``, ``n_clean`` and ``n_recommending`` (clean rows that recommend)."""
    is_valid = col("status") == KEPT
    return validate(raw_df, spec).agg(
        count("*").alias("n_loaded"),
        count_if(is_valid).alias("n_clean"),
        count_if(is_valid & (col("rec") == 1)).alias("n_recommending"),
    )


def class_balance(raw_df: DataFrame, spec: StudySpec = TABLE_SPEC) -> DataFrame:
    """Return the count and share of each outcome observed in the clean rows, with the loaded and clean totals."""
    n_clean = col("n_clean")
    n_recommending = col("n_recommending")
    class_counts = posexplode(array(n_clean - n_recommending, n_recommending)).alias(
        "rec", "n"
    )
    return (
        record_counts(raw_df, spec)
        .select(class_counts, "n_loaded", "n_clean")
        .filter(col("n") > 0)
        .select("rec", "n", (col("n") / n_clean).alias("share"), "n_loaded", "n_clean")
    )


def count_by_status(validated_df: DataFrame) -> DataFrame:
    """Count rows per validation status, including statuses with zero rows."""
    padded_df = pad_missing_labels(
        validated_df.select("status", lit(1).alias("found")),
        "status",
        VALIDATION_STATUSES,
    )
    return padded_df.groupBy("status").agg(count("found").alias("n"))


def profile_rejected_values(
    raw_df: DataFrame, spec: StudySpec = TABLE_SPEC, order_col: str = "seq"
) -> DataFrame:
    """Return the count and first occurrence of each distinct invalid value in the four study columns."""

    def build_check(name: str, is_valid: Column) -> Column:
        failure = struct(
            lit(name).alias("column_name"), column(name).alias("raw_value")
        )
        return when(is_valid, lit(None)).otherwise(failure)

    *flags, measure = resolve_column_names(raw_df.columns, spec.columns)
    checks = [
        *(build_check(flag, is_flag(flag)) for flag in flags),
        build_check(measure, parse_measure(measure) >= 0),
    ]
    return (
        raw_df.select(order_col, inline(array(*checks)))
        .filter(isnotnull("column_name"))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("n"), F.min(order_col).alias(f"first_{order_col}"))
    )


def _parse_rows_with_valid_flags(raw_df: DataFrame, spec: StudySpec) -> DataFrame:
    return cast_study_columns(
        filter_valid_flags(raw_df, [spec.outcome, spec.exposure]), spec
    )


def _fill_missing_band(label: Column) -> Column:
    return coalesce(label, lit(NO_BAND))


def right_closed_rates(raw_df: DataFrame, spec: StudySpec = TABLE_SPEC) -> DataFrame:
    """Compute rates by channel and right-closed hour band. Rows outside all bands count under ``none`` and ``all``."""
    label = _fill_missing_band(band(rescale("mins"), HOUR_BANDS)).alias("band")
    return with_rate(
        with_subtotals(
            count_outcomes(
                _parse_rows_with_valid_flags(raw_df, spec), [label, "received_for_free"]
            ),
            ["band"],
            COUNT_COLUMNS,
        )
    )


def compare_banding_rules(raw_df: DataFrame, spec: StudySpec = TABLE_SPEC) -> DataFrame:
    """Count rows by the bands assigned under three rules: exact minutes, truncated minutes and right-closed hours."""
    labels = [
        _fill_missing_band(col("band")).alias("strict_band"),
        _fill_missing_band(band(truncate("mins"), spec.bands)).alias("truncated_band"),
        _fill_missing_band(band(rescale("mins"), HOUR_BANDS)).alias(
            "right_closed_band"
        ),
    ]
    strict_band = col("strict_band")
    return (
        _parse_rows_with_valid_flags(raw_df, spec)
        .groupBy(*labels)
        .agg(
            count("*").alias("n"),
            count_if("received_for_free").alias("n_free"),
            F.sum("rec").alias("pos"),
        )
        .withColumn(
            "agree",
            (strict_band == col("truncated_band"))
            & (strict_band == col("right_closed_band")),
        )
    )


def unknown_outcome_bounds(
    raw_df: DataFrame, spec: StudySpec = TABLE_SPEC
) -> DataFrame:
    """Compute the rate difference and its bounds over all imputations of unparseable outcomes, per band and overall."""
    is_free = col("received_for_free")
    is_unknown = isnull("rec")
    tables = (
        filter_valid_measure(
            cast_study_columns(filter_valid_flags(raw_df, [spec.exposure]), spec)
        )
        .groupBy("band")
        .agg(
            count_if(is_unknown & is_free).alias("unknown_free"),
            count_if(is_unknown & ~is_free).alias("unknown_paid"),
            *cell_counts(),
        )
    )
    a, b, c, d = get_contingency_table()
    unknown_free = col("unknown_free")
    unknown_paid = col("unknown_paid")
    return with_subtotals(
        tables, ["band"], ["unknown_free", "unknown_paid", *CELLS]
    ).select(
        "band",
        unknown_free,
        unknown_paid,
        rate_difference(a, b, c, d).alias("diff_pp"),
        rate_difference(a, b + unknown_free, c + unknown_paid, d).alias("low_pp"),
        rate_difference(a + unknown_free, b, c, d + unknown_paid).alias("high_pp"),
    )
