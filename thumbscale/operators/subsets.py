"""Measure how results on contiguous subsets of an export deviate from those on the full dataset.

An export lists reviews in runs of the same game, so its first rows are not a representative sample. ``order_col``
names the unique, non-null integer column that defines the export's row order; the physical layout does not matter.

None of these operators shuffles the full table. Rows are counted per range of ``order_col``, and only the few
ranges that need exact row positions are sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    signum,
    when,
    zeroifnull,
)

from thumbscale.functions.banding import count_boundaries_below
from thumbscale.functions.statistics import (
    CELLS,
    ContingencyTable,
    get_contingency_table,
    effect_sign,
)
from thumbscale.operators.cleaning import clean
from thumbscale.operators.contingency import (
    cell_conditions,
    cell_counts,
    build_contingency_tables,
    with_difference,
    with_chi2_test,
)
from thumbscale.operators.ordering import RANGE, range_cuts, with_range_id
from thumbscale.session import checkpoint
from thumbscale.spec import TABLE_SPEC, StudySpec

# 100, 500, 1,000, 5,000 and so on up to 10,000,000.
PREFIX_SIZES = tuple(
    multiplier * 10**power for power in range(2, 8) for multiplier in (1, 5)
)[:-1]

# Only ranges containing a requested row are sorted, so small ranges keep sorting cheap.
_ROWS_PER_RANGE = 20_000


class RowPositionIndex:
    """Looks up rows by position in ``order_col`` order, using the row counts of at most ``MAX_RANGES`` ranges."""

    def __init__(self, ranged_df: DataFrame, order_col: str) -> None:
        self._order = order_col
        self._rows = ranged_df
        range_stats = self._rows.groupBy(RANGE).agg(
            count("*").alias("size"), F.max(order_col).alias("last")
        )
        self._ranges = sorted(range_stats.collect())
        self._rows_before = [0, *accumulate(row["size"] for row in self._ranges)]
        self.n_rows = self._rows_before[-1]

    def first(self, n: int) -> DataFrame:
        """Return the first ``n`` rows, with their 1-based positions in ``place``."""
        range_indices = range(self._range_of(min(n, self.n_rows)) + 1)
        # This predicate is pushed down to the scan, which can skip later files if the table is stored in order.
        rows = (
            self._rows.filter(
                col(self._order) <= self._ranges[range_indices[-1]]["last"]
            )
            if range_indices
            else self._rows
        )
        return self._numbered(rows, range_indices).filter(col("place") <= n)

    def keys_at(self, positions: Sequence[int]) -> list[int]:
        """Collect the ``order_col`` values at a small number of 1-based positions."""
        range_indices = sorted({self._range_of(position) for position in positions})
        rows = self._rows.filter(
            col(RANGE).isin([self._ranges[index][RANGE] for index in range_indices])
        )
        matched_rows = self._numbered(rows, range_indices).filter(
            col("place").isin(list(positions))
        )
        key_by_position = dict(matched_rows.select("place", self._order).collect())
        return [key_by_position[position] for position in positions]

    def _range_of(self, position: int) -> int:
        return bisect_left(self._rows_before, position) - 1

    def _numbered(self, rows: DataFrame, range_indices: Sequence[int]) -> DataFrame:
        """Filter ``rows`` to the given ranges and add each row's global position as ``place``."""
        offsets = pa.table(
            {
                RANGE: pa.array(
                    [self._ranges[index][RANGE] for index in range_indices], pa.int32()
                ),
                "place": pa.array(
                    [self._rows_before[index] for index in range_indices], pa.int64()
                ),
            }
        )
        position_in_range = row_number().over(
            Window.partitionBy(RANGE).orderBy(self._order)
        )
        joined = rows.join(broadcast(rows.sparkSession.createDataFrame(offsets)), RANGE)
        return joined.withColumn("place", col("place") + position_in_range).drop(RANGE)


def _assign_ranges(df: DataFrame, order_col: str) -> DataFrame:
    return with_range_id(df, order_col, range_cuts(df, order_col, _ROWS_PER_RANGE))


def take_first_rows(
    df: DataFrame, n: int | Callable[[int], int], order_col: str = "seq"
) -> DataFrame:
    """Return the first ``n`` rows, adding their positions as ``place``. ``n`` may be a function of the row count."""
    row_index = RowPositionIndex(_assign_ranges(df, order_col), order_col)
    return row_index.first(n(row_index.n_rows) if callable(n) else n)


def prefix_sensitivity(
    raw: DataFrame,
    sizes: Sequence[int] = PREFIX_SIZES,
    spec: StudySpec = TABLE_SPEC,
    order_col: str = "seq",
) -> DataFrame:
    """Compute the effect on the cleaned rows of each prefix and of the full table, flagging sign reversals.

    Prefixes are taken before cleaning, as when truncating a file. Sizes at or above the row count are skipped.
    """
    row_index = RowPositionIndex(_assign_ranges(raw, order_col), order_col)
    sizes = sorted({size for size in sizes if 0 < size < row_index.n_rows})
    segments = build_contingency_tables(
        clean(raw, spec),
        [count_boundaries_below(order_col, row_index.keys_at(sizes)).alias("id")],
    )
    prefixes = raw.sparkSession.range(len(sizes) + 1, numPartitions=1).join(
        segments, "id", "left"
    )

    # These unpartitioned windows only process one row per prefix size.
    asc_window = Window.orderBy("id")
    desc_window = Window.orderBy(desc("id"))
    tables = prefixes.select(
        "id",
        lit([*sizes, row_index.n_rows])[col("id")].cast("long").alias("prefix_rows"),
        (col("id") == len(sizes)).alias("is_full"),
        *(F.sum(zeroifnull(name)).over(asc_window).alias(name) for name in CELLS),
    )
    sign_reversed = signum("diff_pp") * signum(F.first("diff_pp").over(desc_window)) < 0
    return with_difference(tables).withColumn("sign_reversed", sign_reversed).drop("id")


def block_sensitivity(
    raw: DataFrame,
    n_blocks: int = 50,
    spec: StudySpec = TABLE_SPEC,
    order_col: str = "seq",
) -> DataFrame:
    """Run the chi-square test on ``n_blocks`` contiguous blocks of cleaned rows, whose sizes differ by at most one."""
    reviews = clean(_assign_ranges(raw, order_col), spec)
    row_index = RowPositionIndex(reviews, order_col)
    n_rows = row_index.n_rows
    end_positions = sorted(
        {-(-block * n_rows // n_blocks) for block in range(1, n_blocks + 1)} - {0}
    )
    # With fewer rows than blocks, some block numbers are unused.
    block_numbers = lit(
        [1 + n_blocks * (position - 1) // n_rows for position in end_positions]
    ).cast("array<int>")
    blocks = reviews.groupBy(
        count_boundaries_below(order_col, row_index.keys_at(end_positions[:-1])).alias(
            "block_no"
        )
    ).agg(
        F.min(order_col).alias(f"first_{order_col}"),
        F.max(order_col).alias(f"last_{order_col}"),
        *cell_counts(),
    )
    return with_chi2_test(blocks.withColumn("block_no", get(block_numbers, "block_no")))


def sign_settling_point(
    raw: DataFrame, spec: StudySpec = TABLE_SPEC, order_col: str = "seq"
) -> DataFrame:
    """Find the last sign change of the cumulative rate difference over the cleaned rows, and count all sign changes.

    Returns one row, or none if no rows remain after cleaning.
    """
    runs = _find_constant_sign_runs(_assign_ranges(raw, order_col), spec, order_col)
    position, sign = col("place"), col("sign")
    starts_new_sign = col("changed") | (position == 1)
    final_sign = max_by(sign, position)
    # The final sign is only known after aggregation, so count mismatching rows for all three possible signs.
    mismatch_counts = array(
        *(
            F.sum(when(sign != value, col("length")).otherwise(0))
            for value in (-1, 0, 1)
        )
    )
    summary = runs.agg(
        F.sum("length").alias("n"),
        final_sign.alias("final_sign"),
        F.max(when(starts_new_sign, position)).alias("settled_place"),
        F.max(when(starts_new_sign, col(order_col))).alias(f"settled_{order_col}"),
        mismatch_counts[final_sign + 1].alias("n_different"),
        count_if("changed").alias("n_changes"),
    )
    return summary.filter(col("n") > 0)


def _find_constant_sign_runs(
    ranged_df: DataFrame, spec: StudySpec, order_col: str
) -> DataFrame:
    """Split the rows into runs of constant cumulative sign; ``changed`` flags runs that start with a sign change.

    Within a range, ``ad - bc`` is minimised when only ``b`` and ``c`` increase, and maximised when only ``a`` and
    ``d`` do. If both bounds have the same sign, the range is a single run and needs no sorting. This holds for
    nearly all ranges once the effect has emerged. In the remaining ranges, each row is its own run.
    """
    # One row per range, so this window and the broadcast below are bounded by MAX_RANGES.
    range_window = Window.orderBy(RANGE)
    ranges = (
        clean(ranged_df, spec)
        .groupBy(RANGE)
        .agg(F.min(order_col).alias(order_col), *cell_counts())
        .withColumns(
            {
                f"before_{name}": F.sum(name).over(range_window) - col(name)
                for name in CELLS
            }
        )
    )
    current = get_contingency_table()
    before = get_contingency_table("before_")
    min_sign = effect_sign(
        before.a, before.b + current.b, before.c + current.c, before.d
    )
    max_sign = effect_sign(
        before.a + current.a, before.b, before.c, before.d + current.d
    )
    ranges = checkpoint(ranges.withColumn("sign", when(min_sign == max_sign, min_sign)))
    full_range_runs = ranges.filter(isnotnull("sign")).select(
        (before.n + 1).alias("place"),
        order_col,
        current.n.alias("length"),
        "sign",
        lit(False).alias("changed"),
    )

    ambiguous_ranges = ranges.filter(isnull("sign")).select(RANGE, *before)
    row_window = (
        Window.partitionBy(RANGE)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    deltas = ContingencyTable(*(in_cell.cast("int") for in_cell in cell_conditions()))
    running_counts = {
        name: offset + F.sum(delta).over(row_window)
        for name, offset, delta in zip(CELLS, before, deltas, strict=True)
    }
    cumulative = get_contingency_table()
    sign = effect_sign(*cumulative)
    single_row_runs = (
        clean(ranged_df.join(broadcast(ambiguous_ranges), RANGE), spec)
        .withColumns(running_counts)
        .select(
            cumulative.n,
            order_col,
            lit(1),
            sign,
            sign != effect_sign(*cumulative.minus(deltas)),
        )
    )
    return full_range_runs.union(single_row_runs)
