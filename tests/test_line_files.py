from collections import Counter

import pytest
from tests.builders import frame, record, write_export
from thumbscale.plans import inputs
from thumbscale.plans.exports import csv_scan_multiline, ingest_audit
from thumbscale.plans.inputs import export_files
from thumbscale.session import settings


def test_existing_export_files_are_not_rewritten(spark, tmp_path):
    write_export(tmp_path / "export_lines.csv" / "1.csv", [])
    assert export_files(spark, str(tmp_path)) == f"{tmp_path}/export_lines.csv"


def test_existing_export_files_are_split_before_multiline_read(
    spark, tmp_path, monkeypatch
):
    for name in ("7.csv", "file_id=7/part=0/data.csv"):
        path = tmp_path / "export_lines.csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        write_export(path, [*(record(seq, "a\nb") for seq in range(50)), '50,"cut off'])
    monkeypatch.setattr(inputs, "PART_BYTES", path.stat().st_size // 2)
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": path.stat().st_size * 2 // 3}
    ):
        records_df = csv_scan_multiline(spark, str(tmp_path))
        audit_df = ingest_audit(spark, str(tmp_path))
    assert records_df.rdd.getNumPartitions() == 4
    actual = Counter(map(tuple, records_df.select("file_id", "seq", "body").collect()))
    assert actual == {(7, str(seq), "a\nb"): 2 for seq in range(50)}
    assert {row.read_mode: row[1:] for row in audit_df.collect()}["multiline"] == (
        204,
        100,
        0,
        0,
        4,
    )
