"""Test the CSV readers against Python's csv module. All records, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.awkward import EDGE_CASE_BODIES
from tests.builders import csv_text, frame, record, make_record_fields, write_export
from tests.losses import losing_shuffles
from thumbscale import session
from thumbscale.functions.csv_text import DIALECT
from thumbscale.plans.inputs import export_files
from thumbscale.session import settings
from thumbscale.sources import blocks
from thumbscale.sources.csv_files import READ_MODES, read_csv, scan_csv
from thumbscale.sources.lines import Lines, file_id
from thumbscale.sources.records import Records
from thumbscale.sources.tables import SCHEMAS

SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def collect_bodies(df):
    return [
        row.body
        for row in sorted(
            df.select("seq", "body").collect(), key=lambda row: int(row.seq)
        )
    ]


@pytest.fixture
def export(tmp_path):
    return write_export(
        tmp_path / "7.csv",
        [record(seq, body) for seq, body in enumerate(EDGE_CASE_BODIES)],
    )


@pytest.mark.parametrize(
    ("split_size", "batch_size"), [(64, 1000), (257, 3), (1000, 1), (10**6, 7)]
)
def test_records_are_independent_of_split_boundaries(
    spark, export, split_size, batch_size
):
    with settings(spark, {SPLIT_SIZE: split_size, BATCH_SIZE: batch_size}):
        scan = scan_csv(spark, export, "parallel")
        assert collect_bodies(scan.table(["seq", "body"])) == list(EDGE_CASE_BODIES)
        assert scan.n_partitions == -(-Path(export).stat().st_size // split_size)


def test_read_recovers_from_lost_shuffle_output(spark, export):
    with settings(spark, {SPLIT_SIZE: 257}), losing_shuffles(spark):
        assert collect_bodies(read_csv(spark, export, "parallel")) == list(
            EDGE_CASE_BODIES
        )


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(*[st.text('a ,"\n\r\\#é\x00\uffff', max_size=6)] * 3),
        min_size=60,
        max_size=120,
    ),
    split_size=st.integers(40, 400),
)
def test_python_csv_output_round_trips(spark, tmp_path_factory, rows, split_size):
    path = write_export(
        tmp_path_factory.mktemp("csv") / "1.csv", map(csv_text, rows), header="x,y,z"
    )
    with settings(spark, {SPLIT_SIZE: split_size}):
        actual = read_csv(spark, path, "parallel").drop("file_id").fillna("").collect()
    assert Counter(map(tuple, actual)) == Counter(rows)


@pytest.mark.parametrize("mode", READ_MODES)
def test_short_fields_round_trip_in_every_position(spark, tmp_path, mode):
    values = [
        "".join(chars)
        for size in range(4)
        for chars in product('a ,"\n\r\\#\t\x00\uffff\ufeff', repeat=size)
    ]
    rows = [
        row
        for value in values
        for row in ((value, "m", "z"), ("k", value, "z"), ("k", "m", value))
    ]
    path = write_export(tmp_path / "1.csv", map(csv_text, rows), header="x,y,z")
    expected = [row for row in rows if mode != "linewise" or "\n" not in "".join(row)]
    assert Counter(
        map(tuple, read_csv(spark, path, mode).drop("file_id").fillna("").collect())
    ) == Counter(expected)


def test_records_are_unchanged_when_blocks_exceed_broadcast_limit(
    spark, export, monkeypatch
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 2)
    with settings(spark, {SPLIT_SIZE: 300, "spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_bodies(read_csv(spark, export, "parallel")) == list(
            EDGE_CASE_BODIES
        )


def test_read_pins_splits_without_changing_session_config(spark, export):
    original_conf = spark.conf.getAll
    with settings(spark, {SPLIT_SIZE: 300}):
        df = read_csv(spark, export, "parallel")
    assert collect_bodies(df) == list(EDGE_CASE_BODIES)
    assert spark.conf.getAll == original_conf and df.sparkSession is spark


def test_raises_if_file_changes_during_read(spark, export):
    df = read_csv(spark, export, "parallel")
    Path(export).write_bytes(Path(export).read_bytes().replace(b"True", b"\n\n\n\n"))
    with pytest.raises(PySparkException, match="changed while it was being read"):
        df.collect()


def test_multiline_mode_uses_one_partition_per_file_regardless_of_size(
    spark, tmp_path, export
):
    write_export(tmp_path / "8.csv", [record(100, "large\nfile" * 10**6)])
    with settings(spark, {SPLIT_SIZE: 10**6}):
        scan = scan_csv(spark, str(tmp_path), "multiline")
        assert collect_bodies(scan.table(None)) == [
            *EDGE_CASE_BODIES,
            "large\nfile" * 10**6,
        ]
        assert scan.n_partitions == 2


@pytest.mark.parametrize(
    ("mode", "split_size"),
    [("parallel", 97), ("parallel", 1000), ("multiline", 97), ("table", 0)],
)
def test_malformed_quote_handling_matches_python_csv(spark, tmp_path, mode, split_size):
    fragments = ['"', '""', ",", ",", ',"', "a", "bcd", '27" monitor', "\n", "\n"]
    text = (
        "x,y,z\n"
        + "".join(random.Random(split_size).choices(fragments, k=2500))
        + 'end"\n'
    )
    expected = [fields for fields in csv.reader(io.StringIO(text)) if fields][1:]
    (tmp_path / "1.csv").write_text(text)
    if mode == "table":
        lines_df = frame(
            spark,
            [(i, 1, line) for i, line in enumerate(text.splitlines())],
            SCHEMAS["export_lines"],
        )
        records = Records.of_lines(Lines.from_table(lines_df, header=["x", "y", "z"]))
    else:
        with settings(spark, {SPLIT_SIZE: split_size}):
            records = (
                Records.of_files if mode == "parallel" else Records.of_whole_files
            )(spark, str(tmp_path))
    actual = (
        records.all(["x", "y", "z"])
        .fillna("")
        .select("line_no", "n_fields", "x", "y", "z")
        .collect()
    )
    assert [row[1:] for row in sorted(actual)] == [
        (len(fields), *(*fields, "", "")[:3]) for fields in expected
    ]


def test_linewise_mode_drops_multiline_records_and_misreads_quoted_record_as_row(
    spark, tmp_path
):
    last_line_has_23_fields = record(3, "x\n1,2,3,4,5,6")
    records = [
        record(1, 'a "b", c'),
        record(2, f"see\n{record(9, 'quoted')}\nabove"),
        last_line_has_23_fields,
    ]
    assert collect_bodies(
        read_csv(spark, write_export(tmp_path / "1.csv", records), "linewise")
    ) == ['a "b", c', "quoted"]


@pytest.mark.parametrize("mode", READ_MODES)
def test_field_count_is_validated_regardless_of_column_pruning(spark, tmp_path, mode):
    fields = make_record_fields()
    records = [
        record(),
        csv_text(fields[:-1]),
        csv_text([*fields, ""]),
        "," * 30_000,
        '1,2,"cut off',
    ]
    df = read_csv(spark, write_export(tmp_path / "1.csv", records), mode)
    assert df.count() == len(df.select("seq").collect()) == 1


def test_file_id_is_parsed_only_from_numeric_filename_or_partition_directory(spark):
    expected_ids = {
        "file:/7.csv": 7,
        "s3a://bucket/9/-12.csv.gz": -12,
        "hdfs:///x/file_id=3/part-0.txt": 3,
    }
    expected_ids["file:/file_id=4/part=12/part-0.txt"] = 4
    other_paths = [
        "file:/a/2021.01.csv",
        "file:/a/2021.02.csv",
        "file:/7/a.csv",
        "file:/b7.csv",
        f"file:/{10**30}.csv",
    ]
    paths_df = frame(
        spark, [(path,) for path in [*expected_ids, *other_paths]], "path string"
    )
    actual_ids = dict(paths_df.select("path", file_id("path")).collect())
    assert expected_ids.items() <= actual_ids.items()
    assert len(
        {actual_ids[path] for path in other_paths if abs(actual_ids[path]) > 10**6}
    ) == len(other_paths)


def test_extra_fields_can_be_allowed(spark, tmp_path):
    records = [
        csv_text(make_record_fields(1)[:-1]),
        csv_text([*make_record_fields(2, "long"), "x", "y\nz"]),
    ]
    assert collect_bodies(
        read_csv(spark, write_export(tmp_path / "1.csv", records), allow_extra=True)
    ) == ["long"]


@pytest.mark.parametrize("mode", READ_MODES)
def test_reads_compressed_files_with_crlf_and_bom(spark, tmp_path, mode):
    (tmp_path / "5.csv.gz").write_bytes(
        gzip.compress('\ufeffx,"y"\r\n1,"a,b"\r\n\r\n2,c\r\n'.encode())
    )
    df = read_csv(spark, str(tmp_path), mode)
    assert sorted(df.select("file_id", "x", "y").collect()) == [
        (5, "1", "a,b"),
        (5, "2", "c"),
    ]


@pytest.mark.parametrize("mode", READ_MODES)
def test_rejects_files_with_mismatched_headers(spark, tmp_path, mode):
    write_export(tmp_path / "1.csv", ["1,2"], header="x,y")
    write_export(tmp_path / "2.csv", ["2,1"], header="y,x")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), mode).collect()


def test_ten_million_character_field_is_not_truncated(spark, tmp_path):
    body = ('é"' * 511 + ",\n") * 10240
    assert len(body) == 10 * 1024 * 1024
    path = write_export(
        tmp_path / "1.csv", [record(1, body), record(2, body.replace("\n", " "))]
    )
    with settings(spark, {SPLIT_SIZE: 6 * 1024 * 1024}):
        assert collect_bodies(read_csv(spark, path, "parallel")) == [
            body,
            body.replace("\n", " "),
        ]
        assert collect_bodies(read_csv(spark, path, "multiline")) == [
            body,
            body.replace("\n", " "),
        ]
        assert collect_bodies(read_csv(spark, path, "linewise")) == [
            body.replace("\n", " ")
        ]


@pytest.mark.parametrize("split_size", [500, 3000, 10**6])
def test_records_spanning_multiple_blocks_preserve_all_lines(
    spark, tmp_path, split_size
):
    long_record = record(1, "a long review\n" * 500)
    unterminated_lines = ['2,"open', *[record()] * 100]
    with settings(spark, {SPLIT_SIZE: split_size}):
        records = Records.of_files(
            spark, write_export(tmp_path / "1.csv", [long_record, *unterminated_lines])
        )
    spans_df = records.all().select("line_no", "n_lines", "record_text", "complete")
    assert sorted(spans_df.collect()) == [
        (2, 501, long_record, True),
        (503, 101, None, False),
    ]
    unterminated_df = records.unfinished_lines().select(
        "line_no", "piece", "record_text"
    )
    assert sorted(unterminated_df.collect()) == [
        (503, i, line) for i, line in enumerate(unterminated_lines)
    ]


def test_oversized_record_error_reports_line_and_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_ROW_BYTES", 2000)
    path = write_export(
        tmp_path / "9.csv", [record(), record(2, "a long review\n" * 500)]
    )
    with settings(spark, {SPLIT_SIZE: 1000}), pytest.raises(
        ValueError, match="line 3 of file 9"
    ):
        read_csv(spark, path)


def test_parallel_mode_matches_spark_multiline_reader_on_sample_exports(spark, tables):
    export_dir = export_files(spark, tables)
    with settings(
        spark, {SPLIT_SIZE: 50_000, "spark.sql.csv.parser.columnPruning.enabled": False}
    ):
        reader = spark.read.options(**DIALECT, recursiveFileLookup=True)
        expected_df = reader.csv(
            export_dir, header=True, multiLine=True, mode="DROPMALFORMED"
        )
        assert Counter(
            read_csv(spark, export_dir, "parallel").drop("file_id").collect()
        ) == Counter(expected_df.collect())
