"""Parse CSV record text into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, get, struct, when

from thumbscale.functions.columns import ColumnOrName, column, evaluate_once
from thumbscale.functions.csv_text import (
    has_parser_unsafe_chars,
    parse_raw_field,
    split_by_parser,
    split_by_pattern,
    strip_carriage_return,
    split_raw_fields,
)


def with_fields(
    df: DataFrame, record: ColumnOrName, header: Sequence[str]
) -> DataFrame:
    """Add or replace one string column per header name. Empty and missing fields are null."""
    text = col("_record")
    is_parser_unsafe = col("_confusing")
    split_df = (
        df.withColumn("_record", strip_carriage_return(record))
        .withColumn("_confusing", has_parser_unsafe_chars(text))
        .withColumn("_by_pattern", when(is_parser_unsafe, split_by_pattern(text)))
        .withColumn(
            "_by_parser",
            evaluate_once(split_by_parser(when(~is_parser_unsafe, text), len(header))),
        )
    )

    def get_field(position: int) -> Column:
        regex_field_sql = f"""replace(get(_by_pattern, {position}), '""', '"')"""
        return expr(
            f"if({regex_field_sql} != '', {regex_field_sql}, _by_parser.field_{position})"
        )

    other_columns = [column(name) for name in df.columns if name not in header]
    return split_df.select(
        *other_columns,
        *(get_field(position).alias(name) for position, name in enumerate(header)),
    )


def with_fields_at(
    df: DataFrame, record: ColumnOrName, positions: Sequence[int]
) -> DataFrame:
    """Add ``n_fields`` and a ``field_<position>`` column for each position. Empty and missing fields are null.

    Unlike :func:`with_fields`, this accepts any field count and tolerates stray quotes. A null record yields nulls.
    """
    split_df = df.withColumn(
        "_fields", evaluate_once(split_raw_fields(strip_carriage_return(record)))
    )
    values = (
        parse_raw_field(get("_fields", position)).alias(f"field_{position}")
        for position in positions
    )
    parsed_fields = evaluate_once(
        struct(array_size("_fields").alias("n_fields"), *values)
    )
    return split_df.withColumn("_found", parsed_fields).select(
        *map(column, df.columns), "_found.*"
    )


def parse_records(df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return ``file_id`` and the columns parsed from ``record_text``. A CSV ``file_id`` column takes precedence."""
    return with_fields(df, "record_text", header).select(
        *map(column, dict.fromkeys(["file_id", *header]))
    )
