"""Multiple testing corrections. Rows with a null ``p`` were not tested and are excluded from the test count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, try_divide

from thumbscale.operators.contingency import ALPHA
from thumbscale.operators.ordering import (
    RunningAggregate,
    with_range_id,
    with_running_aggregates,
)
from thumbscale.session import checkpoint


def with_bonferroni(tests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``significant``: whether ``p`` is below ``alpha`` divided by the number of tests."""
    threshold = tests.agg(try_divide(lit(alpha), count("p"))).scalar()
    return tests.withColumn("significant", coalesce(col("p") < threshold, lit(False)))


def with_false_discovery_rate(tests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the Benjamini-Hochberg ``q``: the minimum ``m * p / rank`` over the current and later ranks of ``m`` tests.

    ``keys`` uniquely identify a row. Tied p-values get the same ``q`` regardless of their relative order, so the
    many tests with ``p`` of exactly 0 or 1 can be distributed across tasks to avoid skew.
    """
    tests = checkpoint(tests)
    is_tested = isnotnull("p").cast("int")
    # Sort untested rows after the largest p-value so they do not affect other rows.
    bucketed = with_range_id(
        tests.withColumn("position", coalesce("p", lit(2.0))),
        "position",
        spread_ties_by=keys,
    )
    order = ["position", *keys]
    ranked = with_running_aggregates(
        bucketed,
        order,
        {
            "rank": RunningAggregate(F.sum, is_tested),
            "m": RunningAggregate(F.sum, is_tested, "whole"),
        },
    )
    suffix_min = RunningAggregate(F.min, col("p") * try_divide("m", "rank"), "onward")
    return with_running_aggregates(checkpoint(ranked), order, {"q": suffix_min}).select(
        *tests.columns, "q"
    )
