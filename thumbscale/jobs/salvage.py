"""Recover records from CSV fragments that start or end inside a review, or contain stray quotes.

Tracking quote parity from the start of the file does not work here: one bad quote inverts the quoting state for the
rest of the file. Instead, each line that cannot be plain review text is classified independently:

``opens``    starts like a record and ends inside a quoted field
``outside``  starts like a record and does not end inside a quoted field
``closes``   parses as the end of a quoted field followed by complete fields
``stray``    has an unmatched quote that could end a field, and matches none of the above

An opening mark followed by a closing mark delimits a frame: the lines of one multiline record. Corruption therefore
affects only nearby records, and a line known to be inside a review is never treated as a record, whatever its content.
A record that has the right field count only when its stray quotes are treated as literals, as in ``27" monitor``, is
also kept, but counted separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from thumbscale.functions.csv_text import (
    is_repairable,
    can_close_record,
    can_continue_quoted_field,
    can_open_record,
    has_unescaped_quote,
    has_odd_quotes,
    is_record,
    mended,
    strip_carriage_return,
)
from thumbscale.operators.ordering import (
    RANGE,
    RunningAggregate,
    with_running_aggregates,
)
from thumbscale.operators.totals import build_sum_exprs
from thumbscale.session import materialize_as_parquet
from thumbscale.sources.blocks import MAX_ROW_BYTES, too_large
from thumbscale.sources.csv_files import write_csv
from thumbscale.sources.fields import with_fields
from thumbscale.sources.lines import Lines, format_header

RECOVERED, MENDED = "recovered", "mended"
SKIP_REASONS = ("header", "empty", "partial_record", "stray_quote", "malformed")

# Records in a review export begin with two numeric fields, ``seq`` and ``app_id``.
RECORD_START_PATTERN = r"^[0-9]+,[0-9]+,"

_FRAME_KEYS = ["file", "frame"]


def salvage(lines: Lines, start_pattern: str = RECORD_START_PATTERN) -> DataFrame:
    """Reassemble lines into rows of ``file_id``, ``line_no``, ``n_lines``, ``record_text`` and ``status``.

    Each line belongs to exactly one row, and its text is unchanged. The status is ``recovered``, ``mended`` or one of
    ``SKIP_REASONS``, where ``partial_record`` is a line of a review whose start or end is missing. ``start_pattern`` is
    a regex matching the start of a record's first line. A frame's size does not affect its status, but a frame too
    large for a Spark row raises an error.
    """
    lines_df = materialize_as_parquet(
        _assign_frames(lines.df, start_pattern), "fragments"
    )
    in_frame = isnotnull("frame")
    sizes_df = (
        lines_df.filter(in_frame)
        .groupBy(*_FRAME_KEYS, "file_id")
        .agg(F.min("line_no").alias("line_no"), *build_sum_exprs(["bytes"]))
    )
    if oversized := sizes_df.filter(col("bytes") > MAX_ROW_BYTES).first():
        raise too_large(oversized["file_id"], oversized["line_no"])

    joined_text = array_join(
        sort_array(collect_list(struct("line_no", "record_text")))["record_text"], "\n"
    )
    frames_df = (
        lines_df.filter(in_frame)
        .groupBy(*_FRAME_KEYS, "file_id", "orphaned")
        .agg(
            F.min("line_no").alias("line_no"),
            count("*").alias("n_lines"),
            joined_text.alias("record_text"),
        )
    )
    records_df = frames_df.union(
        lines_df.filter(~in_frame)
        .withColumn("n_lines", lit(1))
        .select(*frames_df.columns)
    )

    text = strip_carriage_return("record_text")
    status = (
        when(text == format_header(lines.header), "header")
        .when(col("orphaned"), "partial_record")
        .when(text == "", "empty")
        .when(is_record(text, len(lines.header)), RECOVERED)
        .when(is_repairable(text, len(lines.header)), MENDED)
        .when(has_odd_quotes(text), "stray_quote")
        .otherwise("malformed")
    )
    return records_df.select(
        "file_id", "line_no", "n_lines", "record_text", status.alias("status")
    )


def build_salvage_report(salvaged_df: DataFrame) -> DataFrame:
    """Report each file's total line count, recovered and mended record counts, and line counts by status."""

    def count_lines(status: str) -> Column:
        return F.sum(when(col("status") == status, col("n_lines")).otherwise(0)).alias(
            f"{status}_lines"
        )

    return salvaged_df.groupBy("file_id").agg(
        F.sum("n_lines").alias("n_lines"),
        *(
            count_if(col("status") == status).alias(f"{status}_records")
            for status in (RECOVERED, MENDED)
        ),
        *map(count_lines, (RECOVERED, MENDED, *SKIP_REASONS)),
    )


def salvage_to_folder(
    lines: Lines, output: str, start_pattern: str = RECORD_START_PATTERN
) -> DataFrame:
    """Write the salvage results to a new directory and return the report.

    ``records`` contains the salvaged records as valid CSV, and ``ledger`` is an audit table covering every input line.
    """
    salvage(lines, start_pattern).write.parquet(f"{output}/ledger")
    ledger_df = lines.df.sparkSession.read.parquet(f"{output}/ledger")
    repaired_text = when(
        col("status") == MENDED, mended(strip_carriage_return("record_text"))
    )
    records_df = ledger_df.filter(col("status").isin(RECOVERED, MENDED))
    records_df = records_df.select(
        coalesce(repaired_text, "record_text").alias("record_text")
    )
    write_csv(
        with_fields(records_df, "record_text", lines.header).drop("record_text"),
        f"{output}/records",
    )
    return build_salvage_report(ledger_df)


def _assign_frames(lines_df: DataFrame, start_pattern: str) -> DataFrame:
    """Assign each line its line number and ``frame``, and flag lines of incomplete frames as ``orphaned``."""
    text, mark = col("line_text"), col("mark")
    marked_df = lines_df.withColumn(
        "mark",
        when(~has_unescaped_quote(text), lit(None))
        .when(
            text.rlike(start_pattern),
            when(can_open_record(text), "opens").otherwise("outside"),
        )
        .when(can_continue_quoted_field(text), lit(None))
        .when(can_close_record(text), "closes")
        .when(has_odd_quotes(text), "stray"),
    )
    marked_line = when(mark.isNotNull(), struct(RANGE, "line_id", mark))
    aggregates = {
        "line_no": RunningAggregate(F.sum, lit(1)),
        "previous": RunningAggregate(F.max, marked_line, "before"),
        "next": RunningAggregate(F.min, marked_line, "after"),
    }
    opened = col("previous.mark").eqNullSafe("opens")
    closed = col("next.mark").eqNullSafe("closes")
    unmarked = mark.isNull()
    frame_id = when((mark == "opens") & closed, col("line_id")).when(
        opened & ((mark == "closes") | (unmarked & closed)), col("previous.line_id")
    )
    # If the next mark starts another record, the opening line has a stray quote and is not a truncated record.
    truncated = ~coalesce(col("next.mark").isin("opens", "outside"), lit(False))
    in_partial_frame = (
        when(unmarked, closed | (opened & truncated))
        .when(mark == "opens", truncated)
        .otherwise(mark == "closes")
    )
    return with_running_aggregates(
        marked_df, ["line_id"], aggregates, by=["file"]
    ).select(
        "file",
        "file_id",
        "line_no",
        text.alias("record_text"),
        (octet_length(text) + 1).alias("bytes"),
        frame_id.alias("frame"),
        (frame_id.isNull() & in_partial_frame).alias("orphaned"),
    )
