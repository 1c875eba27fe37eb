"""Queries that run the CSV export jobs on the ``export_lines`` archive.

Jobs that take a path read the ``export_lines.csv`` directory if it exists, or CSV files restored from the archive
otherwise. The remaining jobs read the archived lines directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thumbscale.functions.columns import column
from thumbscale.jobs import audit, profile, repair, salvage, study
from thumbscale.jobs.load import ExportStore
from thumbscale.plans.inputs import (
    export_files,
    export_files_and_parts,
    fragment_files,
    load_fragments,
    load_lines,
    load_records,
)
from thumbscale.session import new_output_path
from thumbscale.sources.blocks import Blocks
from thumbscale.sources.csv_files import read_csv
from thumbscale.sources.lines import EXPORT_HEADER
from thumbscale.sources.rates_tsv import read_rates
from thumbscale.spec import EXPORT_SPEC, counting_spec


def study_rates_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full study on the CSV files, including multiline records."""
    return study.run_study(spark, export_files(spark, tables_dir)).reports


def study_rates_linewise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full study treating each physical line as one record, which is fast but lossy."""
    return study.run_study(
        spark, export_files(spark, tables_dir), mode="linewise"
    ).reports


def rates_tsv_sink(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch counting job on the CSV files, write rates per channel and band as TSV, and read them back."""
    output = output or new_output_path(spark, "rates")
    study.count_rates(spark, export_files(spark, tables_dir), output)
    return read_rates(spark, output)


def count_any_export(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compute rates by early access and total playtime from export fragments with malformed quoting."""
    output = output or new_output_path(spark, "rates")
    spec = counting_spec(outcome=8, exposure=15, minutes=19)
    study.count_rates(
        spark,
        fragment_files(spark, tables_dir),
        output,
        spec,
        n_fields=len(EXPORT_HEADER),
    )
    rates = read_rates(spark, output).withColumnRenamed("received_for_free", "exposure")
    return rates.withColumn("rate", col("rate").cast("double"))


def hours_study_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the loaded and retained record counts, and the rates by channel and by band in hours."""
    return study.run_hours_study(spark, export_files(spark, tables_dir))


def export_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each export column: inferred type (flag, number or text), empty count, cardinality and length."""
    return profile.profile_columns(spark, export_files(spark, tables_dir))


def bias_study_from_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study's significance tests on the raw CSV files and write the results."""
    return study.publish_significance_tests(
        spark,
        export_files(spark, tables_dir),
        output or new_output_path(spark, "tests"),
    )


def export_to_clean_table(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports into clean and quarantine tables, and summarise their contents."""
    store = ExportStore(spark, output or new_output_path(spark, "export-store"))
    store.load(export_files(spark, tables_dir))
    return store.summary()


def _read_exports(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    df = read_csv(spark, folder, mode)
    return df.toDF(*(name.replace(".", "_") for name in df.columns))


def csv_scan_parallel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all well-formed records, splitting each large file across multiple tasks."""
    return _read_exports(spark, export_files(spark, tables_dir), "parallel")


def csv_scan_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all well-formed records from pre-split part files, each scanned sequentially by a single task."""
    _, parts_dir = export_files_and_parts(spark, tables_dir)
    return _read_exports(spark, parts_dir, "multiline")


def csv_scan_linewise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every physical line that is a well-formed record on its own."""
    return _read_exports(spark, export_files(spark, tables_dir), "linewise")


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the three read modes on the same files: retained, lost and spurious records, and partition counts."""
    return audit.compare_read_modes(spark, *export_files_and_parts(spark, tables_dir))


def csv_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the records dropped for a field count mismatch, flagging those a minimum-count check would accept."""
    return audit.find_field_count_mismatches(load_records(spark, tables_dir))


def retention_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all records by status: ``kept``, or the first validation rule that they fail."""
    return audit.count_records_by_status(load_records(spark, tables_dir))


def linewise_loss_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether dropping multiline records biases the measured effect."""
    return audit.compute_effect_by_record_shape(load_records(spark, tables_dir))


def line_prefix_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the effect for each full file and for its first N lines, at several values of N."""
    return audit.compute_effect_by_line_prefix(load_records(spark, tables_dir))


def csv_truncated_tail(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the archive without the incomplete records of truncated files, and return a per-file report."""
    blocks = Blocks(load_lines(spark, tables_dir))
    repair.drop_truncated_records(blocks).write.parquet(
        output or new_output_path(spark, "repaired")
    )
    return repair.build_truncation_report(blocks)


def fragment_salvage(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Recover records from badly quoted export fragments into valid CSV, and report line counts per fragment."""
    report = salvage.salvage_to_folder(
        load_fragments(spark, tables_dir), output or new_output_path(spark, "salvaged")
    )
    return report.withColumnRenamed("file_id", "fragment_id")


def csv_rewrite_splittable(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the exports with one record per line, and read the main fields back line by line."""
    output = output or new_output_path(spark, "splittable")
    repair.rewrite_splittable(load_records(spark, tables_dir), output)
    return read_csv(spark, output, "linewise").select(
        col("file_id").cast("long"),
        "seq",
        "review_id",
        "body",
        "recommended",
        "received_for_free",
        column(EXPORT_SPEC.measure).alias("playtime_at_review"),
    )
