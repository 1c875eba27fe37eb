"""Locate CSV record boundaries without reading each file sequentially.

A task that starts mid-file cannot tell whether it is inside a quoted field, so a single scan parses every block
speculatively from both quote states. Each block produces one small summary row. Propagating the quote state through
a file's summaries then determines which of the two parse results is correct.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    stack,
    struct,
    when,
    zeroifnull,
)

from thumbscale import session
from thumbscale.operators.ordering import RANGE
from thumbscale.sources.block_tasks import summarise_blocks
from thumbscale.sources.lines import Lines, file_id, extract_part_number

# Maximum size of a single Spark row.
MAX_ROW_BYTES = 2**31 - 2**10

BLOCK = ["file", RANGE]
FILE = ["file", "file_id", "part"]

# The range count scales with table size, so this limits each sort task to roughly a million lines.
_RANGES_PER_SORT = 4


def too_large(file: int, line_no: int) -> ValueError:
    return ValueError(
        f"the record at line {line_no} of file {file} does not fit in a Spark row"
    )


class Blocks:
    """Block metadata for ``lines``, checkpointed in ``table`` with one row per block.

    ``opened`` is the starting line number and byte offset of the record that is open at the start of the block.
    ``opens`` is the same for a record that starts in the block and continues past it. ``unfinished`` is true if the
    record that is open at the end of the block is never terminated.
    """

    def __init__(self, lines: Lines) -> None:
        self.lines = lines
        self.table = session.checkpoint(
            _propagate_quote_state(_summarize_blocks(lines))
        )
        record_bytes = col("bytes_before") + col("head.bytes") - col("opened.byte")
        self._facts = self.table.agg(
            (count("*") <= session.MAX_BROADCAST_ROWS).alias("fits_broadcast"),
            bool_or("ends_inside").alias("has_edges"),
            bool_or(col("lacks_head") | col("lacks_tail")).alias("lacks_text"),
            F.min(
                when(record_bytes > MAX_ROW_BYTES, struct("file_id", "opened.line_no"))
            ).alias("too_large"),
        ).first()

    @property
    def has_edges(self) -> bool:
        """Whether any block ends in the middle of a record."""
        return bool(self._facts.has_edges)

    @staticmethod
    def in_head() -> Column:
        """Return a predicate for :meth:`placed` lines whose record began in an earlier block."""
        return col("starts_inside") & (
            col("line_id") <= coalesce("head_end", "last_line")
        )

    @staticmethod
    def in_tail() -> Column:
        """Return a predicate for :meth:`placed` lines whose record is still open at the end of the block."""
        return col("ends_inside") & (
            col("line_id") >= coalesce("tail_start", "first_line")
        )

    def placed(self, in_order: bool = False, full_text: bool = True) -> DataFrame:
        """Join each line to its block's metadata. With ``in_order``, lines are grouped by block and sorted.

        If ``full_text`` is false, add ``line_bytes`` and allow compacting the text to what quote tracking requires.
        """
        can_broadcast = self._facts.fits_broadcast
        meta = self.table.drop("head", "tail")
        df = self.lines.df.drop("file_id", "part").join(
            broadcast(meta) if can_broadcast else meta, BLOCK, "left"
        )
        if not full_text:
            df = _with_line_bytes(df)
        if in_order and not (can_broadcast and self.lines.in_order):
            df = _repartition_by_block(
                df if full_text else _compact_line_text(df), self.lines.n_ranges
            )
        in_bounds = col("line_id").between(col("first_line"), col("last_line"))
        input_changed_error = raise_error("the input changed while it was being read")
        return df.withColumn(
            "starts_inside",
            when(in_bounds, col("starts_inside")).otherwise(input_changed_error),
        )

    def edges(self) -> DataFrame:
        """Return the records that are open at the end of a block, as ``text`` fragments of one or more lines.

        Each fragment has its record's ``line_no``, its own ``first_line_no``, and whether the record is ``complete``.
        For file input, the first scan stores the fragments, so only a record covering an entire block needs a rescan.
        """
        if self._facts.too_large:
            raise too_large(*self._facts.too_large)

        def build_edge(line_no: str, first_line_no: Column, complete: Column) -> Column:
            return struct(
                line_no,
                first_line_no.alias("first_line_no"),
                complete.alias("complete"),
            )

        head = build_edge(
            "opened.line_no",
            col("lines_before") + 1,
            isnotnull("head_end") | ~col("unfinished"),
        )
        tail = build_edge("opens.line_no", col("opens.line_no"), ~col("unfinished"))
        stacked = stack(lit(2), head, col("head.text"), tail, col("tail.text")).alias(
            "edge", "text"
        )
        fragments = self.table.select(*FILE, stacked).dropna(subset="text")
        if self._facts.lacks_text:
            missing_edge = when(self.in_head() & col("lacks_head"), head)
            missing_edge = missing_edge.when(self.in_tail() & col("lacks_tail"), tail)
            lines = (
                self.placed().withColumn("edge", missing_edge).filter(isnotnull("edge"))
            )
            row_number = F.row_number().over(
                Window.partitionBy("file", "edge.first_line_no").orderBy("line_id")
            )
            numbered_edge = col("edge").withField(
                "first_line_no", col("edge.first_line_no") + row_number - 1
            )
            fragments = fragments.union(lines.select(*FILE, numbered_edge, "line_text"))
        return fragments.select(*FILE, "edge.*", "text")


def _repartition_by_block(lines: DataFrame, n_ranges: int | None) -> DataFrame:
    if n_ranges is None:
        partitioned_df = lines.repartition(*BLOCK)
    else:
        n_partitions = math.ceil(n_ranges / _RANGES_PER_SORT)
        partitioned_df = lines.repartitionById(n_partitions, col(RANGE) % n_partitions)
    return partitioned_df.sortWithinPartitions(*BLOCK, "line_id")


def _with_line_bytes(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_bytes", zeroifnull(octet_length("line_text")) + 1)


def _compact_line_text(lines: DataFrame) -> DataFrame:
    """Shrink text before a shuffle: record boundaries depend only on the last two characters between quotes."""
    return lines.withColumn(
        "line_text", regexp_replace("line_text", '[^"]+(?=[^"]{2})', "")
    )


def _summarize_blocks(lines: Lines) -> DataFrame:
    is_file_source = "path" in lines.df.columns
    df = _with_line_bytes(lines.df)
    if not lines.in_order:
        df = _repartition_by_block(_compact_line_text(df), lines.n_ranges)
    summaries = summarise_blocks(
        df, "path" if is_file_source else "file_id", with_text=lines.in_order
    )
    if is_file_source:
        return summaries.select("*", file_id("path"), extract_part_number("path")).drop(
            "path"
        )
    return summaries.withColumn("part", lit(None).cast("int"))


def _propagate_quote_state(summaries: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy(RANGE)

    # A block preserves, toggles or resets the quote state. A reset ends in the same state from either initial
    # state, which makes earlier blocks irrelevant.
    toggles = col("from_outside.ends_inside").cast("int")
    resets_state = col("from_outside.ends_inside") == col("from_inside.ends_inside")
    toggles_before_reset = zeroifnull(
        F.max(when(resets_state, col("n_swaps") - toggles)).over(running_window)
    )
    running_totals = {
        "n_swaps": F.sum(toggles).over(running_window),
        "lines_before": F.sum("size").over(running_window) - col("size"),
        "bytes_before": F.sum("bytes").over(running_window) - col("bytes"),
    }
    parse_result = when(col("starts_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    blocks = (
        summaries.withColumns(running_totals)
        .withColumn("ends_inside", (col("n_swaps") - toggles_before_reset) % 2 == 1)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(running_window)
        )
        .withColumns(
            {name: parse_result[name] for name in ("n_records", "head", "tail")}
        )
    )

    tail_position = struct(
        (col("lines_before") + col("size") - col("tail.size") + 1).alias("line_no"),
        (col("bytes_before") + col("bytes") - col("tail.bytes")).alias("byte"),
    )
    open_record_start = when(isnotnull("tail"), tail_position)
    last_head_range = F.max(when(isnotnull("head"), col(RANGE)).otherwise(-1)).over(
        file_window
    )
    return blocks.withColumns(
        {
            "opens": open_record_start,
            "opened": F.max(open_record_start).over(
                running_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "unfinished": col("ends_inside") & (last_head_range <= col(RANGE)),
            "head_end": col("head.last_line"),
            "tail_start": col("tail.first_line"),
            "lacks_head": col("starts_inside") & isnull("head.text"),
            "lacks_tail": isnotnull("tail") & isnull("tail.text"),
        }
    ).drop("from_outside", "from_inside", "n_swaps")
