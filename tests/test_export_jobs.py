"""Tests for the CSV export jobs. All records, including the malformed ones, are synthetic."""

import csv
import re
from bisect import bisect
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from tests.awkward import EDGE_CASE_BODIES
from tests.builders import (
    HEADER_LINE,
    csv_text,
    record,
    make_record_fields,
    write_export,
)
from thumbscale.jobs import audit, repair, salvage, study
from thumbscale.plans.exports import count_any_export, fragment_salvage
from thumbscale.session import build_session, settings
from thumbscale.sources.csv_files import read_csv
from thumbscale.sources.lines import EXPORT_HEADER, Lines, read_text
from thumbscale.sources.records import Records
from thumbscale.spec import PLAYTIME_LABELS

RECORDS = [
    record(1, "two\nlines", free=True, minutes=30),
    record(2, recommends=False, minutes=30, store_purchase="False"),
    record(3, minutes=60, store_purchase="n/a"),
    record(4, minutes=-0.5),
    csv_text([*make_record_fields(5, minutes=10), "extra"]),
    record(6, free="yes"),
    '7,1,,7,en,"cut off\nhere',
]


@pytest.fixture
def exports(tmp_path):
    write_export(tmp_path / "in" / "1.csv", RECORDS)
    return str(tmp_path / "in")


def test_study_returns_sorted_reports_and_registers_view(spark, exports):
    result = study.run_study(spark, exports, keep=["lang"])
    assert result.reports.collect() == [
        ("band", "1_under1h", "all", 2, 1, 0.5),
        ("band", "2_1to10h", "all", 1, 1, 1.0),
        ("band_channel", "1_under1h", "False", 1, 0, 0.0),
        ("band_channel", "1_under1h", "True", 1, 1, 1.0),
        ("band_channel", "2_1to10h", "False", 1, 1, 1.0),
        ("channel", "all", "False", 2, 1, 0.5),
        ("channel", "all", "True", 1, 1, 1.0),
        ("purchase", "all", "False", 1, 0, 0.0),
        ("purchase", "all", "True", 1, 1, 1.0),
        ("total", "all", "all", 3, 2, 0.6667),
    ]
    assert result.channel_report_in_sql.collect() == [
        ("False", 2, 1, 0.5),
        ("True", 1, 1, 1.0),
    ]
    assert result.n_partitions == 1
    assert spark.sql("SELECT lang, count(*) FROM reviews GROUP BY lang").collect() == [
        ("en", 3)
    ]


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "author.playtime_at_review,received_for_free,store_purchase,recommended"
    path = write_export(tmp_path / "1.csv", ["700,True,False,False"], header)
    tests_df = study.publish_significance_tests(spark, path, str(tmp_path / "out"))
    assert sorted(tests_df.select("test", "b").collect()) == [
        ("3_10to100h", 1),
        ("all", 1),
        ("purchase", 1),
    ]


def test_count_rates_is_lenient_and_accounts_for_every_record(spark, exports, tmp_path):
    assert study.count_rates(spark, exports, str(tmp_path / "out")) == study.Counters(
        kept=5, skipped=2
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text().splitlines() == [
        "False\t1_under1h\t2\t3\t0.6667",
        "False\t2_1to10h\t1\t1\t1.0000",
        "True\t1_under1h\t1\t1\t1.0000",
    ]


def test_export_fragment_counts_match_python_csv_reader(spark, tables):
    csv.field_size_limit(2**31 - 1)
    lines = pd.read_parquet(f"{tables}/export_fragments.parquet").sort_values("line_id")
    positive, total = Counter(), Counter()
    for _, texts in lines.groupby("fragment_id").line_text:
        # Drop the last record: it is either the sentinel line or a truncated record that absorbed the sentinel.
        *records, _ = csv.reader(
            text.replace("\r", "_") + "\n" for text in [*texts, "end"]
        )
        for fields in records:
            if len(fields) >= 23 and {fields[8], fields[15]} <= {"True", "False"}:
                is_number = re.fullmatch(
                    r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", fields[19], re.ASCII
                )
                if is_number and -1 < float(fields[19]) < float("inf"):
                    key = (
                        fields[15],
                        PLAYTIME_LABELS[bisect([60, 600, 6000], float(fields[19]))],
                    )
                    total[key] += 1
                    positive[key] += fields[8] == "True"
    actual = count_any_export(spark, tables).collect()
    assert {row[:2]: row[2:4] for row in actual} == {
        key: (positive[key], total[key]) for key in total
    }
    assert len(actual) == 8 and all(
        row.rate == pytest.approx(row.positive / row.total, abs=5.1e-5)
        for row in actual
    )


def test_exports_are_readable_in_session_reused_with_cluster_overrides(spark, exports):
    expected = read_csv(spark, exports).count()
    assert (
        read_csv(
            build_session(overrides={"spark.task.maxFailures": "3"}), exports
        ).count()
        == expected
        > 0
    )


def test_rerun_overwrites_published_significance_tests(spark, exports, tmp_path):
    output_path = str(tmp_path / "out")
    study.publish_significance_tests(spark, exports, output_path)
    study.publish_significance_tests(
        spark, write_export(tmp_path / "2.csv", [record(minutes=7000)]), output_path
    )
    assert sorted(row.test for row in spark.read.parquet(output_path).collect()) == [
        "4_over100h",
        "all",
        "purchase",
    ]
    assert len(pd.read_parquet(output_path)) == 3


def test_audit_shows_only_parallel_mode_is_splittable_and_lossless(spark, exports):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 256}):
        actual = {
            row.read_mode: row[1:]
            for row in audit.compare_read_modes(spark, exports).collect()
        }
    assert actual == {
        "multiline": (10, 5, 0, 0, 1),
        "linewise": (10, 4, 1, 0, 3),
        "parallel": (10, 5, 0, 0, 3),
    }


def test_audit_counts_missing_and_spurious_records_separately(spark, tmp_path):
    path = write_export(
        tmp_path / "1.csv",
        ['27" monitor,a,b', '"too short\nfalse,a,b\n",x'],
        header="x,y,z",
    )
    actual = {
        row.read_mode: row[2:5]
        for row in audit.compare_read_modes(spark, path).collect()
    }
    assert actual == {
        "multiline": (1, 0, 0),
        "parallel": (1, 0, 0),
        "linewise": (1, 1, 1),
    }


def read_single_part_file(directory):
    (part_file,) = Path(directory).glob("file_id=1/part=*/part-*")
    return part_file.read_bytes()


def test_repair_leaves_file_with_stray_quote_unchanged(spark, tmp_path):
    path = write_export(
        tmp_path / "1.csv", [record().replace("fine", 'my 27" monitor'), *RECORDS[:-1]]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        assert repair.repair_files(spark, path, str(tmp_path / "out")).collect() == [
            (1, 9, False, 0, 7)
        ]
    assert read_single_part_file(tmp_path / "out") == Path(path).read_bytes()


def test_repair_drops_only_truncated_record_and_is_idempotent(spark, exports, tmp_path):
    original = Path(exports, "1.csv").read_bytes()
    source = exports
    for output_dir, expected_report in (
        ("once", (1, 10, True, 2, 6)),
        ("twice", (1, 8, False, 0, 6)),
    ):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
            assert repair.repair_files(
                spark, source, str(tmp_path / output_dir)
            ).collect() == [expected_report]
        source = str(tmp_path / output_dir)
        assert read_single_part_file(source) + f"{RECORDS[-1]}\n".encode() == original
    assert Path(exports, "1.csv").read_bytes() == original


@pytest.mark.parametrize(("n_lines", "n_records"), [(1, 0), (4, 3)])
def test_subset_ends_at_last_complete_record(
    spark, exports, tmp_path, n_lines, n_records
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        repair.repair_files(spark, exports, str(tmp_path / "out"), n_lines)
    assert read_single_part_file(tmp_path / "out").decode() == "\n".join(
        [HEADER_LINE, *RECORDS[:n_records], ""]
    )


def test_repair_rejects_duplicate_file_ids(spark, exports, tmp_path):
    write_export(Path(exports, "later", "1.csv"), [record()])
    with pytest.raises(ValueError, match="several files have the id 1"):
        repair.repair_files(spark, exports, str(tmp_path / "out"))


def test_rewrite_splittable_changes_only_line_breaks(spark, tmp_path):
    rows = [("#1", body) for body in EDGE_CASE_BODIES]
    path = write_export(
        tmp_path / "4.csv", map(csv_text, rows), header='key,"text, raw"'
    )
    repair.rewrite_splittable(Records.of_files(spark, path), str(tmp_path / "out"))
    actual_df = read_csv(spark, str(tmp_path / "out"), "linewise")
    assert actual_df.columns == ["file_id", "key", "text, raw"]
    assert sorted(actual_df.collect()) == sorted(
        ("4", key, re.sub("[\r\n]", " ", body)) for key, body in rows
    )

    repair.rewrite_splittable(
        Records.of_files(spark, str(tmp_path / "out")), str(tmp_path / "again")
    )
    assert sorted(
        read_csv(spark, str(tmp_path / "again"), "linewise").collect()
    ) == sorted(actual_df.collect())


def salvaged(spark, path, lines):
    path.write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        fragment = Lines.from_text(read_text(spark, str(path)), EXPORT_HEADER)
        return salvage.salvage(fragment).orderBy("line_no").collect()


def test_salvage_skips_only_corrupt_records(spark, tmp_path):
    embedded_record = record(99, "a record quoted in a review")
    outer_record = record(1, f"start\n{embedded_record}\nend")
    valid = [
        record(2),
        record(3, "a, b"),
        record(4, "x\n\ny"),
        outer_record,
        record(5, app_name="a\nb", body="c\nd"),
    ]
    corrupt_records = {
        "start missing": outer_record.split("\n", 1)[1],
        "stray quote in a field": record(6).replace("fine", 'fi"ne'),
        "stray quote that seems to open": record(7).replace("fine", '"fine'),
        "stray quote that seems to close": record(8).replace("fine", 'fine"'),
        "stray quote in a first line": outer_record.replace("start", 'st"art'),
        "stray quote in an inner line": record(9, "a\nb\nc").replace("\nb\n", '\n"b\n'),
        "end missing": outer_record.rsplit("\n", 1)[0],
    }
    first, *rest = corrupt_records.values()
    lines = "\n".join(
        [first, *(text for corrupt in rest for text in [*valid, corrupt])]
    ).split("\n")

    actual = salvaged(spark, tmp_path / "1.csv", lines)
    assert [
        row.record_text for row in actual if row.status == salvage.RECOVERED
    ] == valid * len(rest)
    assert "\n".join(row.record_text for row in actual).split("\n") == lines


def test_salvage_repairs_stray_quotes_and_preserves_them_as_text(spark, tmp_path):
    templates = [
        record(1, "my 27# monitor"),
        record(2, "it is 27#"),
        record(3, 'a 27# screen, "wide"\nand a 5# disk\nof 3# too'),
        record(4, f"x\n{record(99)}\ny", app_name="12# record"),
        record(5, "two## more") + "\r",
    ]
    path = write_export(
        tmp_path / "1.csv", [*(text.replace("#", '"') for text in templates), record(6)]
    )
    report = salvage.salvage_to_folder(
        Lines.from_files(spark, path), str(tmp_path / "out")
    ).first()
    assert (report.recovered_records, report.mended_records, report.mended_lines) == (
        1,
        5,
        9,
    )
    written = (
        read_csv(spark, str(tmp_path / "out" / "records"))
        .drop("file_id")
        .orderBy("seq")
        .collect()
    )
    expected = [
        tuple(field.replace("#", '"') or None for field in row)
        for row in csv.reader([*templates, record(6)])
    ]
    assert list(map(tuple, written)) == expected


def test_fragment_salvage_writes_valid_csv_and_accounts_for_every_line(
    spark, tables, tmp_path
):
    report = (
        fragment_salvage(spark, tables, str(tmp_path / "out"))
        .toPandas()
        .set_index("fragment_id")
    )
    n_lines = (
        pd.read_parquet(f"{tables}/export_fragments.parquet")
        .fragment_id.value_counts()
        .to_dict()
    )
    by_status = report.drop(columns="n_lines").filter(like="_lines")
    assert report.n_lines.to_dict() == by_status.sum(axis=1).to_dict() == n_lines
    n_written = read_csv(spark, str(tmp_path / "out" / "records")).count()
    assert n_written == report.recovered_records.sum() + report.mended_records.sum()
    assert report.mended_records.sum() > report.stray_quote_lines.sum()


@pytest.mark.parametrize("n_lines", [1, 300])
def test_salvage_ignores_records_embedded_in_review_of_any_length(
    spark, tmp_path, n_lines
):
    first_line, last_line = record(1, "a\nb").split("\n")
    actual = salvaged(
        spark, tmp_path / "1.csv", [first_line, *[record(2)] * n_lines, last_line]
    )
    assert [(row.status, row.n_lines) for row in actual] == [
        (salvage.RECOVERED, n_lines + 2)
    ]


def test_salvage_matches_csv_reader_on_parseable_files(spark, exports, tmp_path):
    report = salvage.salvage_to_folder(
        Lines.from_files(spark, exports), str(tmp_path / "out")
    ).first()
    assert (report.n_lines, report.recovered_records) == (10, 5)
    assert (
        report.header_lines,
        report.malformed_lines,
        report.partial_record_lines,
    ) == (1, 1, 2)
    actual, expected = (
        read_csv(spark, path).drop("file_id")
        for path in (str(tmp_path / "out" / "records"), exports)
    )
    assert set(actual.collect()) == set(expected.collect())
