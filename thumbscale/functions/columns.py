"""Helpers for referencing and evaluating columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Resolve a column or column name to a Column, treating dots in a name literally rather than as struct access."""
    if isinstance(value, str):
        return col("`" + value.replace("`", "``") + "`")
    return value


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to prevent re-evaluation. Use the result as a top-level column.

    Catalyst inlines a column's expression into every filter that references it. It does not push those filters
    through a generator, so an expensive parse runs once per row regardless of how many filters use its result.
    """
    return explode(array(value))
