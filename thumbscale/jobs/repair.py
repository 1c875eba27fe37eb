"""Repair CSV exports that are truncated inside a review or are not splittable by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    greatest,
    lit,
    replace,
    row_number,
    when,
)

from thumbscale.functions.csv_text import strip_carriage_return
from thumbscale.operators.ordering import RANGE
from thumbscale.session import broadcast_if_small, checkpoint, materialize_as_parquet
from thumbscale.sources.blocks import FILE, Blocks
from thumbscale.sources.csv_files import write_single_line_records
from thumbscale.sources.line_files import write_files
from thumbscale.sources.lines import Lines, Paths
from thumbscale.sources.records import Records


def drop_truncated_records(blocks: Blocks) -> DataFrame:
    """Drop the last record's lines from each file that ends inside a quoted field. No text is shuffled."""
    return (
        blocks.placed()
        .filter(_is_in_complete_record())
        .select("line_id", "file_id", "line_text")
    )


def _is_in_complete_record() -> Column:
    return ~(col("unfinished") & Blocks.in_tail())


def build_truncation_report(blocks: Blocks) -> DataFrame:
    """Report ``n_lines``, ``truncated``, ``dropped_lines`` and ``n_records`` (complete records only) per file."""
    n_lines = F.sum("size")
    is_truncated = bool_or("unfinished")
    return (
        blocks.table.groupBy("file", "file_id")
        .agg(
            n_lines.alias("n_lines"),
            is_truncated.alias("truncated"),
            when(is_truncated, n_lines - F.max("opens.line_no") + 1)
            .otherwise(0)
            .alias("dropped_lines"),
            greatest(F.sum("n_records") - int(blocks.lines.headed), lit(0)).alias(
                "n_records"
            ),
        )
        .drop("file")
    )


def first_lines(lines: Lines, n_lines: int) -> Lines:
    """Return each file's header and the next ``n_lines`` lines. Later blocks are counted but not shuffled."""
    keys = ["file", RANGE]
    lines_before = F.sum("count").over(Window.partitionBy("file").orderBy(RANGE)) - col(
        "count"
    )
    offsets_df = (
        lines.df.groupBy(*keys)
        .count()
        .select(*keys, lines_before.alias("lines_before"))
    )
    blocks_df = broadcast_if_small(
        checkpoint(offsets_df.filter(col("lines_before") <= n_lines))
    )
    line_no = col("lines_before") + row_number().over(
        Window.partitionBy(*keys).orderBy("line_id")
    )
    prefix_df = (
        lines.df.join(blocks_df, keys)
        .withColumn("line_no", line_no)
        .filter(col("line_no") <= n_lines + 1)
    )
    return lines.with_rows(materialize_as_parquet(prefix_df, "first-lines"))


def repair_files(
    spark: SparkSession, exports: Paths, output: str, n_lines: int | None = None
) -> DataFrame:
    """Write repaired copies of CSV files to a new directory, named by file id, and return the truncation report.

    If ``n_lines`` is set, each file is first limited to that many lines, producing subsets that any reader accepts.
    """
    lines = Lines.from_files(spark, exports)
    blocks = Blocks(lines if n_lines is None else first_lines(lines, n_lines))
    if (
        duplicate := blocks.table.select(*FILE)
        .distinct()
        .groupBy("file_id", "part")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"several files have the id {duplicate['file_id']}; repair them in separate runs"
        )
    write_files(blocks, output, where=_is_in_complete_record())
    return build_truncation_report(blocks)


def rewrite_splittable(records: Records, output: str) -> None:
    """Write each well-formed record on one line, with its ``file_id``, so that a linewise read drops no records.

    Each carriage return and line feed inside a field is replaced with a space. This does not require parsing records
    into fields, and preserves their original quoting.
    """
    text = strip_carriage_return("record_text")
    for line_break in "\r\n":
        text = replace(text, lit(line_break), lit(" "))
    well_formed_df = records.all().filter(records.has_width())
    id_cols = [] if "file_id" in records.header else ["file_id"]
    write_single_line_records(
        well_formed_df,
        concat_ws(",", *id_cols, text),
        [*id_cols, *records.header],
        output,
    )
