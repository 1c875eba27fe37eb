"""Reweight paid reviews to match the marginal distributions of free reviews using iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from thumbscale.functions.statistics import get_contingency_table
from thumbscale.operators.contingency import build_contingency_tables
from thumbscale.operators.totals import with_subtotals
from thumbscale.session import fits_broadcast, materialize_as_parquet

MARGINS = ("app_id", "lang", "band")


def raked_difference(
    reviews: DataFrame, margins: Sequence[str] = MARGINS, sweeps: int = 10
) -> DataFrame:
    """Compare the free recommendation rate with the paid rate weighted by :func:`rake`, per band and overall."""
    table = get_contingency_table()
    groups = build_contingency_tables(reviews, list(dict.fromkeys([*margins, "band"])))
    groups = groups.withColumns(
        {"target": table.exposed, "weight": table.unexposed.cast("double")}
    )
    weighted_counts = rake(groups, margins, sweeps).select(
        "band",
        table.exposed.alias("n_free"),
        col("weight").alias("paid_weight"),
        table.a.alias("free_pos"),
        (col("weight") * table.rate_unexposed).alias("paid_pos"),
    )
    rate_free = try_divide("free_pos", "n_free")
    rate_paid = try_divide("paid_pos", "paid_weight")
    return (
        with_subtotals(weighted_counts, ["band"], weighted_counts.columns[1:])
        .withColumns(
            {
                "rate_free": rate_free,
                "rate_paid": rate_paid,
                "diff_pp": 100 * (rate_free - rate_paid),
            }
        )
        .drop("free_pos", "paid_pos")
    )


def rake(groups: DataFrame, margins: Sequence[str], sweeps: int) -> DataFrame:
    """Iteratively scale ``weight`` to match the ``target`` total at each level, one margin at a time.

    Null is treated as a level, and weights that sum to zero are unchanged. Reviews with the same margin values share
    a weight, so ``groups`` has one row per combination and is materialized once. Each weight is its initial value
    times one factor per margin, so only the factor table is rewritten after each sweep.
    """
    groups = materialize_as_parquet(groups, "raking-groups")
    levels = groups.select(
        explode(array(*map(_margin_key, margins))).alias("level")
    ).distinct()
    factors_df = materialize_as_parquet(
        levels.withColumn("factor", lit(1.0)), "factors"
    )
    can_broadcast = fits_broadcast(factors_df)

    def split_by_margin(df: DataFrame) -> dict[str, DataFrame]:
        return {margin: df.filter(col("level.margin") == margin) for margin in margins}

    def apply_factors(factors: Mapping[str, DataFrame]) -> DataFrame:
        df = groups
        for margin, table in factors.items():
            df = df.withColumn("level", _margin_key(margin)).join(
                broadcast(table) if can_broadcast else table, "level"
            )
            df = df.withColumn("weight", col("weight") * col("factor")).drop(
                "level", "factor"
            )
        return df

    factor = zeroifnull(try_divide(F.sum("target"), F.sum("weight"))).alias("factor")
    for _ in range(sweeps):
        factors = split_by_margin(factors_df)
        for margin in margins:
            del factors[margin]
            factors[margin] = (
                apply_factors(factors)
                .groupBy(_margin_key(margin).alias("level"))
                .agg(factor)
            )
        factors_df = materialize_as_parquet(
            reduce(DataFrame.union, factors.values()), "factors"
        )
    return apply_factors(split_by_margin(factors_df))


def _margin_key(margin: str) -> Column:
    """Build a join key with the same type for every margin. Wrapping the value in a struct makes the join null-safe."""
    return struct(
        lit(margin).alias("margin"), col(margin).cast("string").alias("value")
    )
