from pathlib import Path

import pytest

from tests.builders import write_feed_file, make_event, record, write_export
from thumbscale import cli
from thumbscale.plans.catalog import all_queries


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_study_supports_custom_columns_and_sql_query(run, tmp_path):
    path = write_export(
        tmp_path / "1.csv",
        ["True,True,False,90,de"],
        header="liked,direct,gift,minutes,lang",
    )
    column_args = [
        "--outcome",
        "liked",
        "--second-exposure",
        "direct",
        "--exposure",
        "2",
        "--measure",
        "minutes",
    ]
    stdout = run(
        "study",
        path,
        *column_args,
        "--keep",
        "lang",
        "--sql",
        "SELECT upper(lang) FROM reviews",
    )
    assert "Read in 1 partitions." in stdout
    assert "2_1to10h" in stdout
    assert "DE" in stdout


def test_hours_prints_counts_before_rates(run, tmp_path):
    stdout = run(
        "hours",
        write_export(
            tmp_path / "1.csv", [record(minutes=60), record(minutes="junk"), "short"]
        ),
    )
    rows = [
        line.replace(" ", "").strip("|")
        for line in stdout.splitlines()
        if line.startswith("|")
    ]
    assert rows[1:] == [
        "loaded|all|all|3|NULL",
        "kept|all|all|2|NULL",
        "channel|all|False|2|1.0",
        "band_channel|1_under1h|False|1|1.0",
    ]


def test_count_supports_custom_columns_in_headerless_files(run, tmp_path):
    (tmp_path / "1.csv").write_text('90,True,False,27" wide\n90,True,False\n')
    column_args = ["--measure", 0, "--outcome", 1, "--exposure", 2, "--fields", 4]
    assert "Kept 1 records, skipped 1." in run(
        "count", tmp_path / "1.csv", tmp_path / "out", *column_args
    )
    assert [part.read_text() for part in (tmp_path / "out").glob("part-*")] == [
        "False\t2_1to10h\t1\t1\t1.0000\n"
    ]


@pytest.mark.parametrize(
    ("command", "writes", "shown"),
    [
        ("profile", False, "number"),
        ("audit", False, "linewise"),
        ("test", True, "purchase"),
        ("load", True, "Loaded 1 files."),
        ("repair", True, "true"),
        ("flatten", True, ""),
        ("salvage", True, "recovered_records"),
    ],
)
def test_commands_on_csv_files(run, tmp_path, command, writes, shown):
    path = write_export(tmp_path / "1.csv", [record(body="two\nlines"), '2,1,"cut'])
    assert shown in run(command, path, *[tmp_path / "out"] * writes)
    assert any(tmp_path.glob("out/**/_SUCCESS")) == writes


@pytest.mark.parametrize(
    ("command", "inputs", "options"),
    [
        ("subset", ["raw_reviews"], ["--rows", 5]),
        ("restore", ["export_lines"], []),
        ("upsert", ["raw_reviews", "review_feed"], []),
        ("refresh", ["raw_reviews", "review_feed"], []),
    ],
)
def test_commands_on_tables(run, awkward_tables, tmp_path, command, inputs, options):
    run(
        command,
        *(f"{awkward_tables}/{name}.parquet" for name in inputs),
        tmp_path / "out",
        *options,
    )
    assert any(tmp_path.glob("out/**/part-*"))


def test_score_uses_model_saved_by_train(run, spark, awkward_tables, tmp_path):
    reviews_path = f"{awkward_tables}/raw_reviews.parquet"
    run("train", reviews_path, tmp_path / "model")
    run("score", tmp_path / "model", reviews_path, tmp_path / "out")
    scores = spark.read.parquet(str(tmp_path / "out")).toPandas().probability
    assert scores.between(0, 1, "neither").all() and scores.nunique() > 100


def test_report_writes_sorted_text_blocks(run, awkward_tables, tmp_path):
    run("report", f"{awkward_tables}/study_counts.parquet", tmp_path / "out")
    blocks = "".join(
        part.read_text() for part in sorted((tmp_path / "out").glob("part-*"))
    ).split("\n\n")
    assert blocks[0].startswith(
        "Study -7, 1_under1h\n  free copies   5 of 5 recommend, rate 1.0000\n"
    )
    assert blocks[0].endswith("phi           n/a")


def test_stream_processes_backlog_and_prints_result(run, tmp_path):
    write_feed_file(tmp_path / "feed", "first", [make_event(1, 1, minutes=7000)])
    assert "4_over100h" in run(
        "stream", tmp_path / "feed", tmp_path / "out", "--job", "monitor"
    )


def test_query_writes_result_to_output_directory(run, spark, awkward_tables, tmp_path):
    run("query", "rate_by_channel", awkward_tables, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        f"{name}\n      {query.__doc__}" in stdout and query.__doc__
        for name, query in all_queries().items()
    )


def test_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in guide] == []
