"""Profile the columns of CSV exports before running a study on them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from thumbscale.functions.columns import column, evaluate_once
from thumbscale.functions.parsing import is_flag, parse_measure
from thumbscale.operators.totals import pad_missing_labels
from thumbscale.session import materialize_as_parquet, settings
from thumbscale.sources.lines import Paths
from thumbscale.sources.records import Records

# Value types, in tie-breaking order.
KINDS = ("flag", "number", "text")

_DIGEST_BYTES = 32

# Target input size per task when counting distinct values.
_TASK_BYTES = 32 * 1024 * 1024


def profile_columns(spark: SparkSession, exports: Paths) -> DataFrame:
    """Return one row per header column with its counts by type, distinct count, numeric range and maximum length.

    Malformed records and repeated headers are excluded. A column's ``kind`` is its most frequent value type, or
    ``empty`` if it has no values. Values are pre-aggregated before the shuffle, and long ones are replaced by their
    SHA-256 digest. The shuffle partition count depends on the input size instead of the session config, so the profile
    is computed eagerly and materialized as Parquet.
    """
    records = Records.of_files(spark, exports)
    header = list(records.header)
    is_header_row = reduce(and_, (column(name).eqNullSafe(name) for name in header))
    exploded_fields = posexplode(array(*map(column, header))).alias("field_no", "value")

    value = col("value")
    value_kind = (
        when(value.isNull(), "empty")
        .when(is_flag(value), "flag")
        .when(isnotnull("number"), "number")
    )
    key = when(octet_length(value) < _DIGEST_BYTES, value.cast("binary")).otherwise(
        unhex(sha2(value, 256))
    )
    value_counts_df = (
        records.table()
        .filter(~is_header_row)
        .select(exploded_fields)
        .withColumn("number", evaluate_once(parse_measure(value)))
        .groupBy(
            "field_no",
            key.alias("key"),
            value_kind.otherwise("text").alias("kind"),
            "number",
        )
        .agg(count("*").alias("n"), F.max(length(value)).alias("length"))
    )

    def count_kind(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("n")).otherwise(0))

    max_n = greatest(*map(count_kind, KINDS))
    column_kind = when(max_n == 0, "empty").otherwise(
        coalesce(*(when(count_kind(k) == max_n, k) for k in KINDS))
    )
    profile_df = (
        pad_missing_labels(value_counts_df, "field_no", range(len(header)))
        .groupBy("field_no", lit(header)[col("field_no")].alias("column_name"))
        .agg(
            column_kind.alias("kind"),
            *(count_kind(name).alias(f"n_{name}") for name in ("empty", *KINDS)),
            count("key").alias("n_distinct"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            zeroifnull(F.max("length")).cast("long").alias("max_length"),
        )
    )
    n_bytes = records.blocks.table.agg(zeroifnull(F.sum("bytes"))).first()[0]
    n_partitions = max(spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        return materialize_as_parquet(profile_df, "profile")
