"""Strict parsers for dirty text. Invalid values become null instead of failing the task."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim, when

from thumbscale.functions.columns import ColumnOrName, column

# The only valid string values of a flag.
TRUE, FALSE = "True", "False"

# Spark's cast alone would also accept "60d", "0x1p4", "NaN" and text padded with tabs.
_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_flag(text: ColumnOrName) -> Column:
    """Return whether the text is exactly ``True`` or ``False``, without trimming or case folding."""
    return column(text).isin(TRUE, FALSE)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a flag as a boolean, returning null if it is invalid."""
    text = column(text)
    return when(text == TRUE, True).when(text == FALSE, False)


def format_flag(flag: ColumnOrName) -> Column:
    """Format a boolean as the string ``True`` or ``False``, preserving nulls."""
    flag = column(flag)
    return when(flag, TRUE).when(~flag, FALSE)


def indicator(text: ColumnOrName) -> Column:
    """Parse a flag as 1 or 0, returning null if it is invalid."""
    return parse_flag(text).cast("int")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = column(number)
    return when(F.abs(number) < math.inf, number)


def parse_measure(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal as a finite double. Sign, fraction, exponent and surrounding spaces are optional."""
    text = column(text)
    # Adding zero turns -0.0 into 0.0. ``nullif`` evaluates its argument once, whereas ``when`` would parse it twice.
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double") + 0.0)
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def truncate(number: ColumnOrName) -> Column:
    """Truncate a double of any magnitude toward zero: 59.9 gives 59.0 and -0.5 gives 0.0."""
    number = column(number)
    return number - number % 1


def truncate_to_bigint(number: ColumnOrName) -> Column:
    """Truncate a double toward zero as a bigint, returning null on overflow."""
    number = column(number)
    return when((number >= -(2.0**63)) & (number < 2.0**63), number.cast("long"))


def normalize_language_code(text: ColumnOrName) -> Column:
    """Trim and lowercase a language code. Null and empty values become ``unknown``."""
    return coalesce(nullif(lower(trim(column(text))), lit("")), lit("unknown"))
