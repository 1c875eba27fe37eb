"""Tests for an archived export that spans multiple part files. All records, including malformed ones, are synthetic."""

from itertools import accumulate
from pathlib import Path
from tempfile import mkdtemp

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import HEADER_LINE, make_arrow_table, record
from tests.comparison import assert_matches_sql
from thumbscale.operators import ordering
from thumbscale.plans import exports, exports_sql, inputs, updates, updates_sql
from thumbscale.session import settings
from thumbscale.sources import blocks
from thumbscale.sources.tables import SCHEMAS

PART_BYTES = 3000

BODIES = ["süß " * 20, "two\nlines", f"see\n{record(9, 'quoted')}\n\nabove", 'a "b"']
RECORDS = [
    record(
        seq, BODIES[seq % 4], free=seq % 3 == 0, recommends=seq % 5 > 0, minutes=seq**2
    )
    for seq in range(99)
]
SPANS = [HEADER_LINE, *RECORDS[:50], "", HEADER_LINE, *RECORDS[50:], '99,"cut\noff']
LINES = "\n".join(SPANS).split("\n")


@pytest.fixture
def archive(tmp_path, monkeypatch):
    """Return a table directory containing one four-part export. Restored files are also written there."""
    rows = [(7 * index, 1, line) for index, line in enumerate(LINES)]
    pq.write_table(
        make_arrow_table(rows[::-1], SCHEMAS["export_lines"]),
        tmp_path / "export_lines.parquet",
    )
    monkeypatch.setattr(inputs, "PART_BYTES", PART_BYTES)
    monkeypatch.setattr(
        inputs, "scratch_path", lambda _, purpose: f"{mkdtemp(dir=tmp_path)}/{purpose}"
    )
    return str(tmp_path)


def list_part_files(directory):
    return sorted(Path(directory).glob("**/file_id=1/part=*/part-*.txt"))


def assert_restored_in_parts(directory, times=1):
    sizes = [part_file.stat().st_size for part_file in list_part_files(directory)]
    assert len(sizes) == 4 * times
    assert max(sizes) <= PART_BYTES + 2 * len(f"{HEADER_LINE}\n")


@pytest.mark.parametrize(("n_blocks", "batch_size"), [(2, 3), (8, 1000), (150, 1)])
def test_records_are_assigned_to_parts_by_start_offset(
    spark, archive, monkeypatch, n_blocks, batch_size
):
    spans = [f"{span}\n".encode() for span in SPANS]
    expected = [spans[0]] * 4
    for offset, span in zip(accumulate(map(len, spans[:-1])), spans[1:], strict=True):
        expected[offset // PART_BYTES] += span
    monkeypatch.setattr(ordering, "_MIN_RANGES", n_blocks)
    monkeypatch.setattr(ordering, "_RANGES_PER_TASK", n_blocks)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        export_dir = inputs.export_files(spark, archive)
    assert [
        part_file.read_bytes() for part_file in list_part_files(export_dir)
    ] == expected


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (exports.csv_scan_multiline, exports_sql.WELL_FORMED_RECORDS),
        (exports.bias_study_from_files, exports_sql.BIAS_STUDY_FROM_FILES),
        (exports.csv_scan_linewise, exports_sql.WELL_FORMED_LINES),
        (exports.csv_scan_parallel, exports_sql.WELL_FORMED_RECORDS),
        (exports.hours_study_from_files, exports_sql.HOURS_STUDY_FROM_FILES),
        (exports.rates_tsv_sink, exports_sql.RATES_TSV_SINK),
        (updates.stream_export_rates, updates_sql.STREAM_EXPORT_RATES),
        (exports.study_rates_linewise, exports_sql.STUDY_RATES_LINEWISE),
        (exports.study_rates_multiline, exports_sql.STUDY_RATES_MULTILINE),
        (exports.export_column_profile, exports_sql.EXPORT_COLUMN_PROFILE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_multipart_export_matches_reference_sql(spark, archive, query, sql):
    assert_matches_sql(query(spark, archive), sql, archive)
    assert_restored_in_parts(archive)


def test_audit_excludes_repeated_part_headers(spark, archive):
    audit = {
        row.read_mode: row[1:] for row in exports.ingest_audit(spark, archive).collect()
    }
    assert audit["multiline"] == (len(LINES), 100, 0, 0, 4)
    assert audit["parallel"][:4] == (len(LINES), 100, 0, 0)
    assert audit["linewise"][:4] == (len(LINES), 75, 50, 25)
    assert_restored_in_parts(archive)


def test_multipart_ingest_is_idempotent_across_partitionings(
    spark, archive, tmp_path, monkeypatch
):
    for n_blocks in (8, 3):
        monkeypatch.setattr(ordering, "_MIN_RANGES", n_blocks)
        summary_df = exports.export_to_clean_table(
            spark, archive, str(tmp_path / "store")
        )
        assert_matches_sql(summary_df, exports_sql.EXPORT_TO_CLEAN_TABLE, archive)
    assert_restored_in_parts(archive, times=2)


@pytest.fixture
def sorted_per_task(monkeypatch):
    """Force five-line ranges and return a list that collects the number of archived lines sorted by each task."""
    counts = []
    original_summarise = blocks.summarise_blocks

    def summarise_spy(lines, label, with_text):
        if label == "file_id":
            counts.extend(
                row["count"]
                for row in lines.groupBy(spark_partition_id()).count().collect()
            )
        return original_summarise(lines, label, with_text)

    monkeypatch.setattr(ordering.range_cuts, "__defaults__", (5,))
    monkeypatch.setattr(ordering, "_MIN_ROWS_PER_RANGE", 5)
    monkeypatch.setattr(blocks, "summarise_blocks", summarise_spy)
    return counts


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (exports.csv_scan_linewise, exports_sql.WELL_FORMED_LINES),
        (exports.csv_scan_parallel, exports_sql.WELL_FORMED_RECORDS),
        (exports.hours_study_from_files, exports_sql.HOURS_STUDY_FROM_FILES),
        (exports.rates_tsv_sink, exports_sql.RATES_TSV_SINK),
        (updates.stream_export_rates, updates_sql.STREAM_EXPORT_RATES),
        (exports.study_rates_linewise, exports_sql.STUDY_RATES_LINEWISE),
        (exports.study_rates_multiline, exports_sql.STUDY_RATES_MULTILINE),
        (exports.export_column_profile, exports_sql.EXPORT_COLUMN_PROFILE),
        (exports.export_to_clean_table, exports_sql.EXPORT_TO_CLEAN_TABLE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_lines_sorted_per_task_are_bounded_for_large_archive(
    spark, archive, sorted_per_task, query, sql
):
    assert_matches_sql(query(spark, archive), sql, archive)
    assert sum(sorted_per_task) == len(LINES)
    assert max(sorted_per_task) <= 25
