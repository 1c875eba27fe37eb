"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thumbscale.jobs import audit, profile, refresh, repair, salvage, study
from thumbscale.jobs.load import ExportStore
from thumbscale.models import predictive
from thumbscale.models.classifier import TraitClassifier
from thumbscale.operators.cleaning import clean
from thumbscale.operators.subsets import take_first_rows
from thumbscale.plans.catalog import all_queries
from thumbscale.session import build_session
from thumbscale.sources.blocks import Blocks
from thumbscale.sources.csv_files import READ_MODES
from thumbscale.sources.line_files import write_files
from thumbscale.sources.lines import EXPORT_HEADER, Lines, read_text
from thumbscale.sources.records import Records
from thumbscale.sources.tables import read_table
from thumbscale.spec import EXPORT_SPEC, POSITIONAL_SPEC, StudySpec, counting_spec
from thumbscale.streaming.exports import ExportRates
from thumbscale.streaming.feed import (
    BiasMonitor,
    CleanAndQuarantine,
    CurrentScores,
    WindowRates,
)

STREAMS = {
    "export-rates": ExportRates,
    "clean": CleanAndQuarantine,
    "monitor": BiasMonitor,
    "windows": WindowRates,
    "scores": CurrentScores,
}

_SHOWN_ROWS = 50
_ROLES = ("outcome", "second_exposure", "exposure", "measure")
_COUNTING_ROLES = ("outcome", "exposure", "measure")
_ARGUMENT_HELP = {
    "exports": "a CSV file, a folder of them, or a glob pattern",
    "output": "the folder to write",
    "tables": "the folder that holds raw_reviews.parquet and the other tables",
    "reviews": "the review export, as Parquet",
    "feed": "the review feed, as Parquet",
    "tallies": "the tallies per study, band and channel, as Parquet",
    "archive": "exports archived as one row per line, as Parquet",
    "model": "the folder of the model",
    "source": "the folder in which new files appear",
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def _show(df: DataFrame) -> None:
    df.show(_SHOWN_ROWS, truncate=60)


def _build_spec(args: argparse.Namespace) -> StudySpec:
    return StudySpec(*(getattr(args, role) for role in _ROLES))


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the recommendation rates of CSV exports by channel, playtime band, both, and store purchase."""
    result = study.run_study(
        spark, args.exports, args.mode, _build_spec(args), args.keep
    )
    print(f"Read in {result.n_partitions} partitions.")
    _show(result.reports)
    print("The channel report, in SQL:")
    _show(result.channel_report_in_sql)
    for statement in args.sql:
        _show(spark.sql(statement))


def _hours(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how many records of CSV exports are loaded and kept, and their rates under right-closed bands in hours."""
    _show(study.run_hours_study(spark, args.exports, _build_spec(args)))


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print what kind of values each column of CSV exports holds."""
    _show(profile.profile_columns(spark, args.exports).orderBy("field_no"))


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write tab-separated rates per channel and band, and print how many records were kept and skipped."""
    spec = counting_spec(*(getattr(args, role) for role in _COUNTING_ROLES))
    counters = study.count_rates(spark, args.exports, args.output, spec, args.fields)
    print(f"Kept {counters.kept} records, skipped {counters.skipped}.")


def _test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test CSV exports for a free-copy effect, and store the result."""
    _show(
        study.publish_significance_tests(
            spark, args.exports, args.output, _build_spec(args)
        ).orderBy("test")
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a chi-square report, as text, from tallies counted elsewhere."""
    study.write_significance_report(
        read_table(spark, args.tallies, "study_counts"), args.output
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV exports that are not stored yet into a clean table and a quarantine."""
    store = ExportStore(spark, args.output)
    print(f"Loaded {store.load(args.exports, _build_spec(args))} files.")
    _show(store.summary().orderBy("file_id", "destination"))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the read modes on CSV exports, and count their records by the rule that they fail."""
    _show(audit.compare_read_modes(spark, args.exports))
    _show(
        audit.count_records_by_status(
            Records.of_files(spark, args.exports), _build_spec(args)
        )
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy CSV exports without the unfinished last record of those that were cut off."""
    _show(repair.repair_files(spark, args.exports, args.output, args.lines))


def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite CSV exports with one record per line."""
    repair.rewrite_splittable(Records.of_files(spark, args.exports), args.output)


def _salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the records of damaged fragments of review exports."""
    _show(
        salvage.salvage_to_folder(
            Lines.from_text(read_text(spark, args.exports), EXPORT_HEADER), args.output
        )
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write archived exports as CSV files. In a folder of tables, queries read them from export_lines.csv."""
    write_files(
        Blocks(Lines.from_table(read_table(spark, args.archive, "export_lines"))),
        args.output,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn from reviews how likely a recommendation is, and save the model."""
    predictive.fit_recommendation_model(
        clean(read_table(spark, args.reviews, "raw_reviews"))
    ).save(args.model)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the chance that each clean review recommends, by a saved model."""
    reviews = clean(read_table(spark, args.reviews, "raw_reviews"))
    scored = predictive.score_recommendations(TraitClassifier.load(args.model), reviews)
    scored.select("seq", "review_id", "probability").write.parquet(args.output)


def _subset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the first rows of the review export."""
    take_first_rows(
        read_table(spark, args.reviews, "raw_reviews"), args.rows
    ).write.parquet(args.output)


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed into the table of each review's current version."""
    export = read_table(spark, args.reviews, "raw_reviews")
    feed = read_table(spark, args.feed, "review_feed")
    refresh.upsert_reviews(export, feed, args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the feed's new days to the table of daily rates."""
    export = read_table(spark, args.reviews, "raw_reviews")
    feed = read_table(spark, args.feed, "review_feed")
    _show(
        refresh.refresh_daily_rates(export, feed, args.output).orderBy(
            "as_of", ascending=False
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume a streaming job."""
    job = STREAMS[args.job](spark, args.source, args.output)
    job.start(args.every).awaitTermination()
    _show(job.result())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _name_or_position(text: str) -> str | int:
    return int(text) if text.isdecimal() else text


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "thumbscale", description="Measure the effect of free copies on store reviews."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_columns(
        command: argparse.ArgumentParser, roles: Sequence[str], defaults: StudySpec
    ) -> None:
        for role in roles:
            command.add_argument(
                "--" + role.replace("_", "-"),
                type=_name_or_position,
                default=getattr(defaults, role),
                help="header name or position from 0 (default: %(default)s)",
            )

    def add(
        run: Command, *paths: str, study_columns: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in paths:
            command.add_argument(name, help=_ARGUMENT_HELP[name])
        add_columns(command, _ROLES if study_columns else (), EXPORT_SPEC)
        return command

    command = add(_study, "exports", study_columns=True)
    command.add_argument("--mode", choices=READ_MODES, default="parallel")
    command.add_argument(
        "--keep",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="more columns for the view 'reviews'",
    )
    command.add_argument(
        "--sql",
        action="append",
        default=[],
        help="a further question to the view 'reviews'",
    )
    add(_hours, "exports", study_columns=True)
    add(_profile, "exports")
    command = add(_count, "exports", "output")
    add_columns(command, _COUNTING_ROLES, POSITIONAL_SPEC)
    command.add_argument(
        "--fields",
        type=int,
        help="the files have no header, and a record needs this many fields",
    )
    add(_test, "exports", "output", study_columns=True)
    add(_report, "tallies", "output")
    add(_load, "exports", "output", study_columns=True)
    add(_audit, "exports", study_columns=True)
    add(_repair, "exports", "output").add_argument(
        "--lines", type=int, help="first cut each file after this many"
    )
    add(_flatten, "exports", "output")
    add(_salvage, "exports", "output")
    add(_restore, "archive", "output")
    add(_train, "reviews", "model")
    add(_score, "model", "reviews", "output")
    add(_subset, "reviews", "output").add_argument("--rows", type=int, required=True)
    add(_upsert, "reviews", "feed", "output")
    add(_refresh, "reviews", "feed", "output")

    command = add(_stream, "source", "output")
    command.add_argument("--job", choices=STREAMS, required=True)
    command.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )

    queries = all_queries()
    command = add(_query)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument("tables", help=_ARGUMENT_HELP["tables"])
    command.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("thumbscale").setLevel(logging.INFO)
    args.run(build_session(), args)
