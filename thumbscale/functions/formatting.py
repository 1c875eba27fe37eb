"""Format numbers for reports, rounding half away from zero and preserving nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, when

from thumbscale.functions.exact import rounded_ratio
from thumbscale.functions.statistics import MIN_P_VALUE

# Floating-point error can leave an exact half just below the rounding threshold; this factor compensates for it.
_ROUNDING_CORRECTION = 1 + 1e-15


def format_fixed_point(value: Column, places: int) -> Column:
    """Format a computed double with a fixed number of decimal places."""
    return (value * _ROUNDING_CORRECTION).cast(f"decimal(38,{places})").cast("string")


def format_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Format a ratio of non-negative integers with a fixed number of decimal places, without floating-point error."""
    return format_fixed_point(
        rounded_ratio(numerator.cast("decimal(38,0)"), denominator, places), places
    )


def format_signed_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Like :func:`format_ratio`, with the sign of the unrounded value: ``+2.50``, ``-0.00``, or ``+0.00`` for zero."""
    return concat(
        when(numerator < 0, "-").otherwise("+"),
        format_ratio(F.abs(numerator), denominator, places),
    )


def format_p_value(p: Column) -> Column:
    """Format a p-value in scientific notation, or as ``< 1e-300`` if it is below that threshold."""
    return when(p < MIN_P_VALUE, f"< {MIN_P_VALUE}").when(
        p.isNotNull(), format_string("%.3e", p)
    )
