"""Read CSV files with headers into string columns, dropping malformed records instead of failing.

There are three read modes:

``parallel``
    Preserves every record and splits files of any size across tasks. Scans the input twice. This is the default.
``multiline``
    Preserves every record in a single scan, with one task reading each file sequentially. Best for many files
    of moderate size.
``linewise``
    Parses one record per line in a single scan with any number of tasks. Multiline records are lost, and one of
    their lines may be mistaken for a record.

All files in a read must have the same header. Empty fields become null; other values are unchanged. The first two
modes treat a quote inside an unquoted field as a literal character.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from thumbscale.functions.columns import ColumnOrName, column
from thumbscale.functions.csv_text import DIALECT, is_record
from thumbscale.sources.fields import parse_records
from thumbscale.sources.lines import (
    TEXT_OPTIONS,
    Paths,
    file_id,
    first_line,
    format_header,
    parse_header,
    with_file_metadata,
)
from thumbscale.sources.records import Fields, Records
from thumbscale.spec import resolve_column_names

READ_MODES = ("multiline", "parallel", "linewise")

# Use Spark's CSV source for header handling only: no line can contain this separator, quote or comment character.
_WHOLE_LINE_OPTIONS = {
    **DIALECT,
    "sep": "\n",
    "quote": "\n",
    "escape": "\n",
    "comment": "\n",
}


@dataclass(frozen=True)
class CsvScan:
    """A scan of CSV files. ``table`` returns ``file_id`` and the requested fields, or all fields if given ``None``."""

    table: Callable[[Fields | None], DataFrame]
    header: tuple[str, ...]
    source: DataFrame

    @classmethod
    def of(cls, records: Records, allow_extra: bool = False) -> CsvScan:
        return cls(
            partial(records.table, allow_extra=allow_extra),
            records.header,
            records.lines.df,
        )

    @property
    def n_partitions(self) -> int:
        """The number of input partitions."""
        return self.source.rdd.getNumPartitions()


def read_csv(
    spark: SparkSession,
    paths: Paths,
    mode: str = "parallel",
    allow_extra: bool = False,
    fields: Fields | None = None,
) -> DataFrame:
    """Read the complete records whose field count matches the header. ``allow_extra`` also accepts extra fields.

    Select ``fields`` by name or position to avoid parsing unused columns.
    """
    return scan_csv(spark, paths, mode, allow_extra).table(fields)


def scan_csv(
    spark: SparkSession, paths: Paths, mode: str = "parallel", allow_extra: bool = False
) -> CsvScan:
    """Like :func:`read_csv`, but return a :class:`CsvScan`, which also exposes the input partition count."""
    if mode not in READ_MODES:
        raise ValueError(f"the read mode must be one of {READ_MODES}, got {mode!r}")
    if mode != "linewise":
        read_records = (
            Records.of_files if mode == "parallel" else Records.of_whole_files
        )
        return CsvScan.of(read_records(spark, paths), allow_extra)
    if allow_extra:
        raise ValueError("the linewise mode cannot keep records with extra fields")
    return _scan_linewise(spark, paths)


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV files with headers to a new directory, using the dialect that the readers expect."""
    df.write.options(**DIALECT).csv(output_dir, header=True)


def write_single_line_records(
    df: DataFrame, record: ColumnOrName, header: Sequence[str], output_dir: str
) -> None:
    """Write preformatted single-line CSV records verbatim to a new directory, with a header in each file."""
    df.select(column(record).alias(format_header(header))).write.options(
        **_WHOLE_LINE_OPTIONS
    ).csv(output_dir, header=True)


def _scan_linewise(spark: SparkSession, paths: Paths) -> CsvScan:
    header_line = first_line(
        with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(paths))
    )
    header = parse_header(header_line)
    # Spark's parser accepts lines with an unmatched quote, so validate each whole line before splitting it.
    raw_df = spark.read.options(**{**TEXT_OPTIONS, **_WHOLE_LINE_OPTIONS}).csv(
        paths,
        StructType([StructField(header_line, StringType())]),
        header=True,
        enforceSchema=False,
    )
    lines = raw_df.select(
        file_id("_metadata.file_path"), column(header_line).alias("record_text")
    )
    parsed_df = parse_records(
        lines.filter(is_record("record_text", len(header))), header
    )

    def select_fields(fields: Fields | None) -> DataFrame:
        names = header if fields is None else resolve_column_names(header, fields)
        return parsed_df.select(*map(column, dict.fromkeys(["file_id", *names])))

    return CsvScan(select_fields, header, raw_df)
