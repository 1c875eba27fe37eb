"""Add result columns to a DataFrame of documents while preserving its rows and other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from thumbscale.functions.columns import column
from thumbscale.llm.arrays import iter_slices

ROW_KEY = "row_key"


def text_or_empty(col_name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(column(col_name).cast("string"), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Return a 96-bit hash of a row's id and text for use as a join key.

    Hashing the text distinguishes rows with null or duplicate ids. Hashing the id spreads duplicate texts across
    partitions, which avoids join skew.
    """
    text = text_or_empty(text_col)
    digest = md5(
        concat_ws(" ", octet_length(text), column(id_col).cast("string"), text)
    )
    return unhex(substring(digest, 1, 24))


def select_key_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``row_key`` and ``text`` so that input columns cannot collide with intermediate columns."""
    return docs.select(
        row_key(id_col, text_col).alias(ROW_KEY), text_or_empty(text_col).alias("text")
    )


def get_unique_column_name(df: DataFrame, base_name: str = "result") -> str:
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = get_unique_column_name(docs)
    return _flatten_struct(docs.select("*", struct_expr.alias(struct_col)), struct_col)


def left_join_results(
    docs: DataFrame, join_key: Column, results: DataFrame
) -> DataFrame:
    """Left join ``results``, whose first column must hold unique ``join_key`` values. Unmatched rows get nulls."""
    key_col = get_unique_column_name(docs, "key")
    struct_col = get_unique_column_name(docs)
    result_key_col, *value_cols = results.columns
    nested_results = results.select(
        col(result_key_col).alias(key_col), struct(*value_cols).alias(struct_col)
    )
    return _flatten_struct(
        docs.withColumn(key_col, join_key)
        .join(nested_results, key_col, "left")
        .drop(key_col),
        struct_col,
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def apply_text_udf(
    func: Callable[[str], dict], schema_ddl: str, text_col: str
) -> Column:
    """Apply ``func`` to each text, one Arrow batch slice at a time, and return a struct matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def map_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.array(
                    [func(text) for text in texts[row_slice].to_pylist()], arrow_type
                )

    return arrow_udf(map_text_batches, schema)(make_valid_utf8(text_or_empty(text_col)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
