"""Exact arithmetic for counts in the billions, where bigint products overflow and doubles lose precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, greatest, when

# The product of two counts below this limit fits in a bigint.
_SAFE_FACTOR = 3_000_000_000

# Computing 12 digits at a time leaves room in a 38-digit decimal for denominators up to 1e26.
_DIGIT_GROUP = 10**12
_DIGIT_GROUPS = 5


def decimal_product(left: Column, right: Column) -> Column:
    """Return the product of two bigints as a 38-digit decimal."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient."""
    return call_function("div", numerator, denominator)


def cross_product_difference(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return ``ad - bc`` as a double, subtracting before rounding so that the sign and zero results are exact."""
    bigint_diff = a.cast("long") * d - b.cast("long") * c
    decimal_diff = decimal_product(a, d) - decimal_product(b, c)
    fits_in_bigint = greatest(a, b, c, d) < _SAFE_FACTOR
    return when(fits_in_bigint, bigint_diff.cast("double")).otherwise(
        decimal_diff.cast("double")
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two non-negative integers rounded half up, or null if the denominator is zero."""
    scale = 10**places
    return when(
        denominator > 0,
        integer_divide(2 * scale * numerator + denominator, 2 * denominator) / scale,
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a key for exact sorting and comparison of fractions between 0 and 1.

    The key holds the first 60 decimal places, computed by long division. Two distinct fractions differ by at least
    the reciprocal of the product of their denominators, so their keys cannot collide.
    """
    remainder = numerator.cast("decimal(38,0)")
    denominator = denominator.cast("decimal(38,0)")
    digit_groups = []
    for _ in range(_DIGIT_GROUPS):
        dividend = remainder * _DIGIT_GROUP
        digit_groups.append(integer_divide(dividend, denominator))
        remainder = dividend % denominator
    return when(denominator > 0, array(*digit_groups))
