"""Join rows to per-group values while handling skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from thumbscale.session import fits_broadcast

# A group is hot if it holds more than 1 / HOT_GROUP_LIMIT of all rows, so this also bounds the number of hot groups.
HOT_GROUP_LIMIT = 10_000


def join_group_values(
    rows: DataFrame, groups: DataFrame, join_keys: Sequence[str], size: str
) -> DataFrame:
    """Join ``rows`` to a narrow, materialized lookup table with one row per group and its row count in ``size``.

    A small lookup table is broadcast in full. Otherwise, only the hot groups are broadcast and the remaining rows
    use a shuffle join, which avoids skewed partitions. Join keys are compared with null-safe equality.
    """
    key_aliases = {key: f"group_{key}" for key in join_keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    groups = groups.withColumnsRenamed(key_aliases)
    if fits_broadcast(groups):
        return rows.join(broadcast(groups), condition).drop(*key_aliases.values())

    n_rows = groups.agg(F.sum(size)).first()[0]
    hot_groups = broadcast(groups.filter(col(size) * HOT_GROUP_LIMIT > n_rows))
    remaining_rows = rows.join(hot_groups, condition, "left_anti")
    return (
        rows.join(hot_groups, condition)
        .union(remaining_rows.join(groups, condition))
        .drop(*key_aliases.values())
    )
