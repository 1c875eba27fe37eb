"""Column expressions for binning numeric values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, log2, rint, when

from thumbscale.functions.columns import ColumnOrName, column
from thumbscale.spec import Bands

_LARGEST_EXPONENT = 1023


def rescale(value: ColumnOrName, divisor: float = 60.0) -> Column:
    """Convert a measure to a larger unit (by default, minutes to fractional hours)."""
    return column(value) / divisor


def band(value: ColumnOrName, bands: Bands) -> Column:
    """Return the label of the band containing the value, or null if the value is null or outside all bands."""
    value = column(value)

    def is_below(edge: float) -> Column:
        return value < edge if bands.closed == "left" else value <= edge

    result = when(is_below(bands.edges[0]), lit(None))
    for label, upper_edge in zip(bands.labels, bands.edges[1:], strict=True):
        result = result.when(is_below(upper_edge), label)
    return result


def count_boundaries_below(value: ColumnOrName, boundaries: Sequence[int]) -> Column:
    """Count the boundaries strictly below the value by binary search. The list must be short and ascending."""
    value = column(value)

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(value <= boundaries[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return binary_search(0, len(boundaries))


def power_of_two_bin(value: ColumnOrName) -> Column:
    """Return the lower edge of the bin containing a non-negative value, from [0, 1), [1, 2), [2, 4), [4, 8), ..."""
    value = column(value)
    # log2 is inexact near a power of two, so use it only to find the nearest power, then compare to choose the bin.
    nearest_power = F.pow(lit(2.0), least(rint(log2(value)), lit(_LARGEST_EXPONENT)))
    return when(value < 1, 0.0).otherwise(
        when(nearest_power > value, 0.5).otherwise(1.0) * nearest_power
    )
