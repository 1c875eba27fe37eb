"""Sums, subtotals and grand totals over pre-aggregated counts.

Rows are counted once, at the finest grain, where partial aggregation mitigates skew from hot keys. Coarser grains
are rolled up from those counts, so subtotals never require another scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, struct

from thumbscale.spec import ALL


def build_sum_exprs(count_cols: Sequence[str]) -> list[Column]:
    """Build a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in count_cols]


def sum_by_group(
    df: DataFrame, by: Sequence[str | Column], count_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count_cols``, returning one row per group."""
    return df.groupBy(*by).agg(*build_sum_exprs(count_cols))


def with_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    count_cols: Sequence[str],
    label: str | None = ALL,
) -> DataFrame:
    """Add subtotal rows for every combination of ``dimensions``, with the rolled-up columns set to ``label``.

    Columns in neither ``dimensions`` nor ``count_cols`` remain grouping keys. Empty input produces no subtotals.
    """
    group_keys = [name for name in df.columns if name not in count_cols]
    for name in dimensions:
        df = df.withColumn(name, explode(array(name, lit(label))))
    return sum_by_group(df, group_keys, count_cols)


def grand_total(df: DataFrame, count_cols: Sequence[str]) -> Column:
    """Return the sums of ``count_cols`` over all of ``df`` as a struct column.

    This is a scalar subquery. If ``df`` is an aggregate that the outer query also reads, its shuffle is reused.
    """
    return df.agg(struct(*build_sum_exprs(count_cols))).scalar()


def pad_missing_labels(
    df: DataFrame, col_name: str, labels: Sequence[str | int | bool]
) -> DataFrame:
    """Append an otherwise null row per label, so that grouping by ``col_name`` includes labels with no data."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(col_name)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
