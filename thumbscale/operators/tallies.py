"""Test and report on pre-aggregated counts: ``positive`` out of ``total`` per study, band and channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from thumbscale.functions.exact import decimal_product
from thumbscale.functions.formatting import (
    format_fixed_point,
    format_p_value,
    format_ratio,
    format_signed_ratio,
)
from thumbscale.functions.parsing import is_flag, parse_flag
from thumbscale.functions.statistics import CELLS, get_contingency_table
from thumbscale.operators.contingency import with_significance
from thumbscale.operators.totals import with_subtotals
from thumbscale.spec import PLAYTIME_LABELS

AGGREGATE = "AGGREGATE"

_REPORT_TEMPLATE = """\
Study %s, %s
  free copies   %s of %s recommend, rate %s
  paid copies   %s of %s recommend, rate %s
  difference    %s percentage points
  chi-square    %s with 1 degree of freedom over %s reviews
  p-value       %s
  phi           %s
"""


def tables_from_tallies(
    tallies: DataFrame, bands: Sequence[str] = PLAYTIME_LABELS
) -> DataFrame:
    """Build one 2x2 table per study and band, dropping rows with an unknown band, invalid flag or invalid counts."""
    is_free = parse_flag("received_for_free")
    positive = col("positive")
    total = col("total")
    valid_df = tallies.filter(
        col("band").isin(*bands)
        & is_flag("received_for_free")
        & positive.between(0, total)
    )

    def sum_if(condition: Column, count: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return valid_df.groupBy("study_id", "band").agg(
        sum_if(is_free, positive).alias("a"),
        sum_if(is_free, total - positive).alias("b"),
        sum_if(~is_free, positive).alias("c"),
        sum_if(~is_free, total - positive).alias("d"),
    )


def format_report(tables: DataFrame) -> DataFrame:
    """Replace each table's cells with per-channel counts and statistics formatted as strings."""
    a, b, c, d = table = get_contingency_table()
    diff_numerator = 100 * (decimal_product(a, d) - decimal_product(b, c))
    return with_significance(tables).select(
        *(name for name in tables.columns if name not in CELLS),
        a.alias("free_pos"),
        table.exposed.alias("free_n"),
        c.alias("paid_pos"),
        table.unexposed.alias("paid_n"),
        format_ratio(a, table.exposed, 4).alias("free_rate"),
        format_ratio(c, table.unexposed, 4).alias("paid_rate"),
        format_signed_ratio(
            diff_numerator, decimal_product(table.exposed, table.unexposed), 2
        ).alias("diff_pp"),
        format_fixed_point(col("chi2"), 2).alias("chi2"),
        format_p_value(col("p")).alias("p"),
        format_fixed_point(col("phi"), 5).alias("phi"),
    )


def significance_report(tallies: DataFrame) -> DataFrame:
    """Return formatted test results for each study's bands and their ``AGGREGATE``, as columns and a ``text`` block."""
    tables = with_subtotals(
        tables_from_tallies(tallies), ["band"], CELLS, label=AGGREGATE
    )
    report = format_report(tables.withColumnRenamed("band", "label"))
    n_reviews = col("free_n") + col("paid_n")
    channel_cols = [
        "free_pos",
        "free_n",
        "free_rate",
        "paid_pos",
        "paid_n",
        "paid_rate",
    ]
    values = [
        *map(col, ["study_id", "label", *channel_cols, "diff_pp", "chi2"]),
        n_reviews,
        col("p"),
        col("phi"),
    ]
    display_values = [coalesce(value.cast("string"), lit("n/a")) for value in values]
    return report.withColumn("text", format_string(_REPORT_TEMPLATE, *display_values))
