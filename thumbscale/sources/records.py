"""Assemble physical lines into CSV records, regardless of record or file length.

The parallel reader scans the input twice. The first scan resolves each block's starting position and quote state
(:mod:`thumbscale.sources.blocks`). The second assembles records locally within each block, so only records that
cross a block boundary are shuffled. Built-in Spark functions then extract the requested fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnotnull,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from thumbscale.functions.columns import column
from thumbscale.operators.cleaning import validate
from thumbscale.sources.block_tasks import (
    RecordFilter,
    describe_spans,
    extract_block_spans,
)
from thumbscale.sources.blocks import FILE, Blocks
from thumbscale.sources.fields import with_fields_at
from thumbscale.sources.lines import Lines, Paths
from thumbscale.spec import StudySpec, resolve_column_names

Fields = Sequence[str | int]


@dataclass(frozen=True)
class Records:
    """CSV records assembled from ``lines``, block by block or, if ``blocks`` is ``None``, with one task per file."""

    lines: Lines
    blocks: Blocks | None

    @classmethod
    def of_lines(cls, lines: Lines) -> Records:
        return cls(lines, Blocks(lines))

    @classmethod
    def of_files(
        cls, spark: SparkSession, paths: Paths, names: Sequence[str] | None = None
    ) -> Records:
        """Read files, directories or glob patterns in parallel. Headerless files require column ``names``."""
        return cls.of_lines(Lines.from_files(spark, paths, names))

    @classmethod
    def of_whole_files(cls, spark: SparkSession, paths: Paths) -> Records:
        """Read in a single scan, with one task processing each file sequentially."""
        return cls(Lines.from_files(spark, paths, split=False), None)

    @property
    def header(self) -> tuple[str, ...]:
        return self.lines.header

    def spans(self, fields: Fields = (), text: bool = True) -> DataFrame:
        """Split files into spans at unquoted line breaks and extract ``fields``, which are null if empty or missing.

        Each span has ``file_id``, ``part``, its one-based starting ``line_no``, ``n_lines``, ``n_fields``,
        ``is_record`` (false for headers and empty lines), ``complete`` and, if ``text`` is set, ``record_text``. Only a
        file's last span can be incomplete, in which case its text and fields are null; see :meth:`unfinished_lines`.
        """
        names = list(dict.fromkeys(resolve_column_names(self.header, fields)))
        positions = [self.header.index(name) for name in names]
        record_filter = RecordFilter(self.header if self.lines.headed else None)
        if self.blocks is None:
            initial_state = {"lines_before": lit(0), "starts_inside": lit(False)}
            spans = extract_block_spans(
                self.lines.df.withColumns(initial_state),
                record_filter,
                whole_files=True,
            )
        else:
            spans = extract_block_spans(
                self.blocks.placed(in_order=True), record_filter
            )
            if self.blocks.has_edges:
                spans = spans.union(
                    describe_spans(_merge_fragments(self.blocks.edges()), record_filter)
                )
        aliases = {
            f"field_{position}": name
            for position, name in zip(positions, names, strict=True)
        }
        spans = with_fields_at(spans, "record_text", positions).withColumn(
            "complete", isnotnull("n_fields")
        )
        span_columns = [
            "file_id",
            "part",
            "line_no",
            "n_lines",
            "n_fields",
            "is_record",
            *["record_text"] * text,
            "complete",
        ]
        other_columns = [name for name in span_columns if name not in names]
        return spans.select(
            *other_columns, *(col(old).alias(new) for old, new in aliases.items())
        )

    def unfinished_lines(self) -> DataFrame:
        """Return one row per line of each incomplete record, since such a record may cover most of a file.

        Each row has the record's position and a zero-based line index, ``piece``.
        """
        fragments = (self.blocks or Blocks(self.lines)).edges().filter(~col("complete"))
        lines = fragments.select(
            "*", posexplode(split("text", "\n")).alias("piece", "record_text")
        )
        line_index = col("piece") + col("first_line_no") - col("line_no")
        return lines.select(
            "file_id", "part", "line_no", line_index.alias("piece"), "record_text"
        )

    def has_width(self, allow_extra: bool = False) -> Column:
        """Return a predicate for complete spans with the header's field count, or more if ``allow_extra`` is set."""
        n_fields = zeroifnull("n_fields")
        return (
            n_fields >= len(self.header)
            if allow_extra
            else n_fields == len(self.header)
        )

    def all(self, fields: Fields = (), text: bool = True) -> DataFrame:
        """Return all spans that are data records, including malformed ones."""
        return self.spans(fields, text).filter("is_record")

    def table(
        self, fields: Fields | None = None, allow_extra: bool = False
    ) -> DataFrame:
        """Return well-formed records as ``file_id`` and string columns for ``fields`` (all by default).

        The field count is checked on the full record, not just the selected fields.
        """
        names = (
            self.header if fields is None else resolve_column_names(self.header, fields)
        )
        well_formed_df = self.all(names, text=False).filter(self.has_width(allow_extra))
        return well_formed_df.select(*map(column, dict.fromkeys(["file_id", *names])))

    def validated(
        self,
        spec: StudySpec,
        passthrough_fields: Fields = (),
        text: bool = False,
        allow_extra: bool = False,
        every_span: bool = False,
    ) -> DataFrame:
        """Return all records with the study's typed columns, ``passthrough_fields`` and a validation ``status``.

        With ``every_span``, headers and empty lines are included as well.
        """
        df = (self.spans if every_span else self.all)(
            [*spec.columns, *passthrough_fields], text
        )
        return validate(
            df,
            spec.for_header(self.header),
            ~(self.has_width(allow_extra) & col("is_record")),
        )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each record's fragments into one span. Incomplete records get a line count but no text."""
    texts = sort_array(
        collect_list(when(col("complete"), struct("first_line_no", "text")))
    )["text"]
    return fragments.groupBy(*FILE, "line_no", "complete").agg(
        F.sum(regexp_count("text", lit("\n")) + 1).alias("n_lines"),
        when(col("complete"), array_join(texts, "\n")).alias("record_text"),
    )
