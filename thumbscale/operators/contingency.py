"""Build and test 2x2 contingency tables of exposure against outcome for any number of strata in one query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from thumbscale.functions.banding import band
from thumbscale.functions.columns import ColumnOrName, column
from thumbscale.functions.parsing import finite_or_null
from thumbscale.functions.statistics import (
    CELLS,
    ContingencyTable,
    get_contingency_table,
    chi_square,
    chi_square_sf,
    phi,
    rate_difference,
)
from thumbscale.operators.totals import with_subtotals
from thumbscale.spec import Bands

ALPHA = 0.05


def cell_conditions(
    exposure: ColumnOrName = "received_for_free", outcome: ColumnOrName = "rec"
) -> ContingencyTable:
    """Return the row predicate for each cell. Rows with a null exposure or outcome match no cell."""
    exposed = column(exposure).cast("boolean")
    positive = column(outcome).cast("boolean")
    return ContingencyTable(
        exposed & positive,
        exposed & ~positive,
        ~exposed & positive,
        ~exposed & ~positive,
    )


def cell_counts(
    exposure: ColumnOrName = "received_for_free",
    outcome: ColumnOrName = "rec",
    weight: ColumnOrName | None = None,
) -> list[Column]:
    """Return count expressions for cells ``a`` to ``d``, using ``weight`` as a frequency weight if given."""

    def count_matching(condition: Column) -> Column:
        if weight is None:
            return count(when(condition, 1))
        return coalesce(F.sum(when(condition, column(weight))), lit(0))

    return [
        count_matching(condition).alias(name)
        for name, condition in cell_conditions(exposure, outcome)._asdict().items()
    ]


def build_contingency_tables(
    df: DataFrame,
    by: Sequence[ColumnOrName] = (),
    exposure: ColumnOrName = "received_for_free",
    outcome: ColumnOrName = "rec",
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Build one contingency table per observed stratum. With no strata, return one table even for empty input."""
    return df.groupBy(*by).agg(*cell_counts(exposure, outcome, weight))


def with_margins(tables: DataFrame) -> DataFrame:
    """Add the marginal totals, the grand total and the expected cell counts under independence."""
    table = get_contingency_table()
    margins = {
        "n_free": table.exposed,
        "n_paid": table.unexposed,
        "n_pos": table.positive,
        "n_neg": table.negative,
    }
    cell_margins = {
        "a": ("n_free", "n_pos"),
        "b": ("n_free", "n_neg"),
        "c": ("n_paid", "n_pos"),
        "d": ("n_paid", "n_neg"),
    }
    expected = {
        f"expected_{name}": try_divide(col(group).cast("double") * col(outcome), "n")
        for name, (group, outcome) in cell_margins.items()
    }
    return tables.withColumns({**margins, "n": table.n}).withColumns(expected)


def with_group_rates(
    tables: DataFrame, exposed_col: str = "rate_free", unexposed_col: str = "rate_paid"
) -> DataFrame:
    """Add the unrounded exposed and unexposed rates under the given column names."""
    table = get_contingency_table()
    return tables.withColumns(
        {exposed_col: table.rate_exposed, unexposed_col: table.rate_unexposed}
    )


def with_difference(tables: DataFrame) -> DataFrame:
    """Add ``diff_pp``, the exposed minus the unexposed rate in percentage points."""
    return tables.withColumn("diff_pp", rate_difference(*get_contingency_table()))


def with_chi2_test(tables: DataFrame) -> DataFrame:
    """Add ``diff_pp``, Pearson's ``chi2`` and its p-value ``p``; the last two are null if a marginal total is zero."""
    tests = with_difference(tables).withColumn(
        "chi2", chi_square(*get_contingency_table())
    )
    return tests.withColumn("p", chi_square_sf(col("chi2")))


def with_significance(tables: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the chi-square test, its effect size ``phi``, and whether to ``reject`` independence at level ``alpha``."""
    return with_chi2_test(tables).withColumns(
        {"phi": phi(col("chi2"), get_contingency_table().n), "reject": col("p") < alpha}
    )


def build_band_tables(
    df: DataFrame,
    by: Sequence[ColumnOrName] = (),
    exposure: ColumnOrName = "received_for_free",
    outcome: ColumnOrName = "rec",
) -> DataFrame:
    """Build one contingency table per group and observed ``band``, plus a subtotal per group under band ``all``."""
    return with_subtotals(
        build_contingency_tables(df, [*by, "band"], exposure, outcome), ["band"], CELLS
    )


def stratified_test(
    df: DataFrame,
    outcome: ColumnOrName,
    exposure: ColumnOrName,
    measure: ColumnOrName,
    bands: Bands,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test the independence of outcome and exposure in any DataFrame, overall and within each band of a measure.

    Outcome and exposure are boolean. Rows are excluded if either is null or the measure falls outside all bands.
    """
    banded_df = df.select(
        column(outcome).alias("outcome"),
        column(exposure).alias("exposure"),
        band(finite_or_null(measure), bands).alias("band"),
    )
    return with_significance(
        build_band_tables(banded_df.dropna(), exposure="exposure", outcome="outcome"),
        alpha,
    )
