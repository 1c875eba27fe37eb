"""Read the physical lines of CSV exports from files or an archive table."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    xxhash64,
)

from thumbscale.operators.ordering import RANGE, range_cuts, with_range_id
from thumbscale.sources.tables import empty_table

Paths = str | Sequence[str]

# The header of a review export.
EXPORT_HEADER = (
    "seq",
    "app_id",
    "app_name",
    "review_id",
    "lang",
    "body",
    "created_at",
    "updated_at",
    "recommended",
    "votes_helpful",
    "votes_funny",
    "vote_score",
    "comment_count",
    "store_purchase",
    "received_for_free",
    "early_access",
    "author.id",
    "author.games_owned",
    "author.profile_reviews",
    "author.playtime_total",
    "author.playtime_recent",
    "author.playtime_at_review",
    "author.last_played",
)

# Split lines on LF only, and disable partition discovery so directory names never become columns.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# A split size and file open cost larger than any file force one task per file.
_NO_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2**42,
    "spark.sql.files.openCostInBytes": 2**42,
}

_FILE_NUMBER_PATTERN = (
    r"/(?:file_id=(?=-?\d+/(?:part=\d+/)?[^/]*$)|(?=-?\d+(?:\.[a-zA-Z]\w*)+$))(-?\d+)"
)
_PART_NUMBER_PATTERN = r"/file_id=-?\d+/part=(\d+)/[^/]*$"


def _extract_number(path_col: str, pattern: str) -> Column:
    return nullif(regexp_extract(path_col, pattern, 1), lit(""))


def extract_file_number(path_col: str) -> Column:
    """Extract the file number from a path column: 7 for ``7.csv`` or a file under ``file_id=7``, otherwise null."""
    return _extract_number(path_col, _FILE_NUMBER_PATTERN).try_cast("long")


def file_id(path_col: str) -> Column:
    """Return the file ID from :func:`extract_file_number`, falling back to a hash of the path."""
    return coalesce(extract_file_number(path_col), xxhash64(path_col)).alias("file_id")


def extract_part_number(path_col: str) -> Column:
    """Extract the export part number from a path column: 2 for a file under ``file_id=7/part=2``, otherwise null."""
    return _extract_number(path_col, _PART_NUMBER_PATTERN).try_cast("int").alias("part")


def create_scan_session(spark: SparkSession, split: bool = True) -> SparkSession:
    """Return a copy of the session with deterministic file splits, or with no splitting if ``split`` is false.

    A scan gets its split size from the session that created it. In the caller's session, that size depends on the
    current configuration and number of live executors, so two scans could split the same file differently.
    """
    scan_session = spark.newSession()
    overrides = spark.conf.getAll.items() - scan_session.conf.getAll.items()
    for name, value in {
        _MIN_PARTITIONS_KEY: spark.sparkContext.defaultParallelism,
        **dict(overrides),
    }.items():
        # A builder that reuses an active session leaves its cluster settings in the conf, but they cannot be set here.
        if scan_session.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    for name, value in ({} if split else _NO_SPLIT_SETTINGS).items():
        scan_session.conf.set(name, value)
    return scan_session


def read_text(spark: SparkSession, paths: Paths, split: bool = True) -> DataFrame:
    """Read ``line_text`` and file metadata via :func:`create_scan_session`, bound to the caller's session."""
    text_df = with_file_metadata(
        create_scan_session(spark, split).read.options(**TEXT_OPTIONS).text(paths)
    )
    return empty_table(spark, text_df.schema).union(text_df)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line_text`` of a text source with its ``path``, path hash (``file``) and ``split_start``."""
    path = col("_metadata.file_path")
    return text_df.select(
        xxhash64(path).alias("file"),
        path.alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def first_line(text_df: DataFrame) -> str:
    """Return the header line of an arbitrary input file, or the review export header if the input is empty."""
    row = text_df.filter(col("split_start") == 0).select("line_text").first()
    return format_header(EXPORT_HEADER) if row is None else row["line_text"]


def parse_header(line: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([line])))


def format_header(names: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(names)
    return buffer.getvalue()


@dataclass(frozen=True)
class Lines:
    """Lines of CSV files that share a ``header``, grouped into blocks of consecutive lines that each fit in a task.

    ``df`` has ``file`` (the internal file key), ``file_id`` (the reported ID), the block's ``RANGE``, ``line_id``
    (the sort key within a block), ``line_text`` and, for file input, ``path`` and ``part``. ``in_order`` means Spark
    already delivers each block contiguously and in order, as with file splits. If ``headed`` is false, the files have
    no header row and ``header`` only supplies column names. Table input has at most ``n_ranges`` zero-based ranges.
    """

    df: DataFrame
    header: tuple[str, ...]
    in_order: bool
    headed: bool = True
    n_ranges: int | None = None

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        paths: Paths,
        names: Sequence[str] | None = None,
        split: bool = True,
    ) -> Lines:
        """Read lines from files, directories or glob patterns. Headerless files require column ``names``."""
        text_df = read_text(spark, paths, split)
        return cls.from_text(
            text_df, names or parse_header(first_line(text_df)), headed=names is None
        )

    @classmethod
    def from_text(
        cls, text_df: DataFrame, header: Sequence[str], headed: bool = True
    ) -> Lines:
        """Build lines from a :func:`read_text` scan or a micro-batch of :func:`with_file_metadata` output."""
        metadata_columns = [
            "file",
            "path",
            file_id("path"),
            extract_part_number("path"),
            col("split_start").alias(RANGE),
        ]
        df = text_df.withColumn("line_id", monotonically_increasing_id()).select(
            *metadata_columns, "line_id", "line_text"
        )
        return cls(df, tuple(header), in_order=True, headed=headed)

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        header: Sequence[str] = EXPORT_HEADER,
        headed: bool = True,
    ) -> Lines:
        """Build lines from a table with ``file_id``, ``line_id`` and ``line_text`` columns, in any row order."""
        df = table.select(
            col("file_id").alias("file"), "file_id", "line_id", "line_text"
        )
        boundaries = range_cuts(df, "line_id")
        ranged_df = with_range_id(df, "line_id", boundaries)
        return cls(
            ranged_df,
            tuple(header),
            in_order=False,
            headed=headed,
            n_ranges=len(boundaries) + 1,
        )

    def with_rows(self, df: DataFrame) -> Lines:
        """Return a copy restricted to the rows in ``df``, marked as unordered because they may have been shuffled."""
        return replace(self, df=df.select(*self.df.columns), in_order=False)
