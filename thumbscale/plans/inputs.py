"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thumbscale.operators.cleaning import clean
from thumbscale.session import scratch_path
from thumbscale.sources.blocks import Blocks
from thumbscale.sources.filesystem import Location
from thumbscale.sources.line_files import PART_BYTES, write_files
from thumbscale.sources.lines import Lines
from thumbscale.sources.records import Records
from thumbscale.sources.tables import load


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the clean rows of the review export. Columns that a query does not use are pruned from the scan."""
    return clean(load(spark, tables_dir, "raw_reviews"))


def load_lines(spark: SparkSession, tables_dir: str) -> Lines:
    """Load the lines of the archived CSV exports."""
    return Lines.from_table(load(spark, tables_dir, "export_lines"))


def load_fragments(spark: SparkSession, tables_dir: str) -> Lines:
    """Load the lines of the export fragments, treating each fragment as a file with no guaranteed header."""
    fragments = load(spark, tables_dir, "export_fragments").withColumnRenamed(
        "fragment_id", "file_id"
    )
    return Lines.from_table(fragments, headed=False)


def load_records(spark: SparkSession, tables_dir: str) -> Records:
    """Load the records of the archived CSV exports."""
    return Records.of_lines(load_lines(spark, tables_dir))


def export_files(spark: SparkSession, tables_dir: str) -> str:
    """A folder with the exports as CSV files: ``export_lines.csv`` beside the tables, or else a restored copy."""
    return _find_table_dir(spark, tables_dir, "export_lines") or _restore_csv_files(
        load_lines(spark, tables_dir)
    )


def export_files_and_parts(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Return :func:`export_files` and a directory of parts split at record boundaries, for one-task-per-file readers."""
    export_dir = export_files(spark, tables_dir)
    if not _find_table_dir(spark, tables_dir, "export_lines"):
        return export_dir, export_dir
    parts_dir = scratch_path(spark, "export-parts")
    write_files(
        Blocks(Lines.from_files(spark, export_dir)), parts_dir, PART_BYTES, recut=True
    )
    return export_dir, parts_dir


def fragment_files(spark: SparkSession, tables_dir: str) -> str:
    """Return the CSV fragment directory: ``export_fragments.csv`` in ``tables_dir`` if it exists, or a restored copy."""
    return _find_table_dir(spark, tables_dir, "export_fragments") or _restore_csv_files(
        load_fragments(spark, tables_dir)
    )


def _find_table_dir(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    csv_dir = f"{str(tables_dir).rstrip('/')}/{name}.csv"
    return csv_dir if Location(spark, csv_dir).exists() else None


def _restore_csv_files(lines: Lines) -> str:
    csv_dir = scratch_path(lines.df.sparkSession, "exports")
    write_files(Blocks(lines), csv_dir, PART_BYTES)
    return csv_dir
