"""Parse and clean raw string columns into the typed, banded rows used by all rates and tests.

The four study variables are standardized to ``rec`` (1 or 0), ``received_for_free`` and ``store_purchase``
(booleans) and ``mins`` (a double), and a ``band`` column is added. Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from thumbscale.functions.banding import band
from thumbscale.functions.columns import column, evaluate_once
from thumbscale.functions.parsing import (
    indicator,
    is_flag,
    parse_flag,
    parse_measure,
    truncate,
)
from thumbscale.spec import TABLE_SPEC, StudySpec, resolve_column_names

KEPT = "kept"

# Listed in rule evaluation order.
VALIDATION_STATUSES = (
    "malformed",
    "bad_outcome",
    "bad_exposure",
    "bad_measure",
    "negative_measure",
    KEPT,
)


def project(df: DataFrame, columns: Mapping[str, str | int]) -> DataFrame:
    """Select and rename columns, given as ``{new name: source name or position}``."""
    source_names = resolve_column_names(df.columns, columns.values())
    return df.select(
        *(
            column(source).alias(name)
            for name, source in zip(columns, source_names, strict=True)
        )
    )


def filter_valid_flags(df: DataFrame, flags: Iterable[str | int]) -> DataFrame:
    """Keep rows where every flag column is exactly ``True`` or ``False``."""
    for name in resolve_column_names(df.columns, flags):
        df = df.filter(is_flag(name))
    return df


def filter_valid_measure(
    df: DataFrame, measure: str = "mins", minimum: float = 0
) -> DataFrame:
    """Keep rows whose parsed measure is at least ``minimum``."""
    return df.filter(column(measure) >= minimum)


def cast_study_columns(raw_df: DataFrame, spec: StudySpec = TABLE_SPEC) -> DataFrame:
    """Replace the four study columns with typed values. Unparseable values become null, and no rows are dropped."""
    outcome, second_exposure, exposure, measure = source_names = resolve_column_names(
        raw_df.columns, spec.columns
    )
    parsed_columns = {
        "rec": indicator(outcome),
        "received_for_free": parse_flag(exposure),
        "store_purchase": parse_flag(second_exposure),
        "mins": evaluate_once(parse_measure(measure)),
    }
    other_columns = [
        column(name)
        for name in raw_df.columns
        if name not in source_names and name not in parsed_columns
    ]
    typed_df = raw_df.select(
        *other_columns, *(expr.alias(name) for name, expr in parsed_columns.items())
    )
    if spec.truncate:
        typed_df = typed_df.withColumn("mins", truncate("mins"))
    return typed_df.withColumn("band", band("mins", spec.bands))


def clean(raw_df: DataFrame, spec: StudySpec = TABLE_SPEC) -> DataFrame:
    """Return typed rows with a valid outcome, a valid exposure and a finite, non-negative measure.

    An invalid second exposure becomes null, which excludes the row only from analyses of that flag.
    """
    spec = spec.for_header(raw_df.columns)
    return filter_valid_measure(
        cast_study_columns(
            filter_valid_flags(raw_df, [spec.outcome, spec.exposure]), spec
        )
    )


def validate(
    raw_df: DataFrame, spec: StudySpec = TABLE_SPEC, is_malformed: Column | None = None
) -> DataFrame:
    """Return all typed rows with a ``status`` column holding the first failed :func:`clean` rule, or ``kept``."""
    status = (
        when(lit(False) if is_malformed is None else is_malformed, "malformed")
        .when(isnull("rec"), "bad_outcome")
        .when(isnull("received_for_free"), "bad_exposure")
        .when(isnull("mins"), "bad_measure")
        .when(col("mins") < 0, "negative_measure")
        .otherwise(KEPT)
    )
    return cast_study_columns(raw_df, spec).withColumn("status", status)
