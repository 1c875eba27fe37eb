"""Compute globally ordered row numbers and running aggregates without a single-partition sort.

The sort key is bucketed into ranges of roughly equal size. Partial aggregates are computed per range and
accumulated, then each range is scanned independently, starting from the aggregate of the preceding ranges. No task
processes more than one range at a time, even if a single group holds most of the rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, when, xxhash64

# Name of the range ID column. Range IDs preserve the sort order of the key.
RANGE = "key_range"

# Cap the range count so a table with one row per range is safe to collect, broadcast or sort in a single task.
MAX_RANGES = 20_000

ROWS_PER_RANGE = 250_000

_MIN_RANGES = 8
_MIN_ROWS_PER_RANGE = 2000
_RANGES_PER_TASK = 4
_SAMPLED_PER_RANGE = 50
_BACKWARD = ("onward", "after")


def choose_range_count(df: DataFrame, wanted: int = 0) -> int:
    """Return ``wanted``, raised if needed to keep all shuffle tasks busy and capped at ``MAX_RANGES``."""
    spark = df.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return min(MAX_RANGES, max(_RANGES_PER_TASK * n_tasks, wanted))


def range_cuts(
    df: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE
) -> list[float]:
    """Return approximate quantiles of a numeric column as ascending range boundaries. Frequent values are repeated.

    The boundaries come from a sample and affect only load balancing, not results.
    """
    n_rows = df.count()
    n_ranges = min(
        choose_range_count(df, n_rows // rows_per_range),
        max(_MIN_RANGES, n_rows // _MIN_ROWS_PER_RANGE),
    )
    sample = df.select(key).sample(
        min(1.0, _SAMPLED_PER_RANGE * n_ranges / max(n_rows, 1)), seed=0
    )
    return sample.approxQuantile(
        key, [i / n_ranges for i in range(1, n_ranges)], 0.2 / n_ranges
    )


def with_range_id(
    df: DataFrame,
    key: str,
    cuts: Sequence[float] | None = None,
    spread_ties_by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``RANGE`` ID for a numeric key. Computing ``cuts`` scans ``df``, so checkpoint expensive inputs first.

    Rows with equal keys share a range by default. For a skewed double key where tie order does not matter,
    ``spread_ties_by`` names columns to hash into a salt that spreads tied rows over a proportional number of ranges.
    """
    cut_counts = Counter(range_cuts(df, key) if cuts is None else cuts) or Counter(
        [0.0]
    )
    lower_bounds = [-math.inf, *sorted(cut_counts)]
    bucketed = Bucketizer(
        splits=[*lower_bounds, math.inf], inputCol=key, outputCol=RANGE
    ).transform(df)
    bucket = col(RANGE).cast("int")
    if not spread_ties_by:
        return bucketed.withColumn(RANGE, bucket)
    ranges_per_bucket = [cut_counts[bound] for bound in lower_bounds]
    salt = pmod(xxhash64(*spread_ties_by), lit(ranges_per_bucket)[bucket] + 1)
    offset = when(col(key) == lit(lower_bounds)[bucket], salt).otherwise(0)
    return bucketed.withColumn(
        RANGE, lit(list(accumulate(ranges_per_bucket)))[bucket] - offset
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An ``F.sum``, ``F.min`` or ``F.max`` aggregate over the window frame given by ``span``.

    ``up_to`` and ``onward`` include the current row, ``before`` and ``after`` exclude it, and ``whole`` covers the
    entire group.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    span: Literal["up_to", "onward", "before", "after", "whole"] = "up_to"


def with_running_aggregates(
    bucketed: DataFrame,
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each ``by`` group, ordered by ``RANGE`` and then by ``order``.

    The aggregate of the other ranges is added to each range as a carry-in row that sorts first. This avoids a join
    and shuffles the data rows only once.
    """

    def build_cross_range_window(span: str) -> WindowSpec:
        window = Window.partitionBy(*by).orderBy(
            desc(RANGE) if span in _BACKWARD else RANGE
        )
        return window.rowsBetween(
            Window.unboundedPreceding,
            Window.unboundedFollowing if span == "whole" else -1,
        )

    def build_local_window(span: str) -> WindowSpec:
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order to look ahead.
        window = Window.partitionBy(*by, RANGE).orderBy(
            "is_row", *(map(desc, order) if span in _BACKWARD else order)
        )
        return window.rowsBetween(
            Window.unboundedPreceding,
            -1 if span in ("before", "after") else Window.currentRow,
        )

    carry_in_rows = (
        bucketed.groupBy(*by, RANGE)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(build_cross_range_window(spec.span))
                for name, spec in columns.items()
            }
        )
        .withColumn("is_row", lit(False))
    )
    row_values = {
        name: spec.value for name, spec in columns.items() if spec.span != "whole"
    }
    return (
        bucketed.withColumns({**row_values, "is_row": lit(True)})
        .unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: spec.aggregate(name).over(build_local_window(spec.span))
                for name, spec in columns.items()
            }
        )
        .filter("is_row")
        .drop("is_row")
    )


def with_row_number(
    bucketed: DataFrame, order: Sequence[str], name: str = "place"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by ``RANGE`` and then by ``order``."""
    return with_running_aggregates(
        bucketed, order, {name: RunningAggregate(F.sum, lit(1))}
    )
