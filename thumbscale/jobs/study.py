"""Run the study on CSV exports: rate reports, batch counts and significance tests."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    inline,
    isnotnull,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from thumbscale.functions.banding import band, rescale
from thumbscale.functions.columns import column
from thumbscale.functions.parsing import format_flag
from thumbscale.operators.cleaning import KEPT, clean, cast_study_columns
from thumbscale.operators.contingency import build_contingency_tables, with_significance
from thumbscale.operators.rates import (
    channel_rates_in_sql,
    register_reviews_view,
    study_reports,
    count_outcomes,
)
from thumbscale.operators.tallies import significance_report
from thumbscale.operators.totals import pad_missing_labels
from thumbscale.session import checkpoint, materialize_as_parquet
from thumbscale.sources.csv_files import scan_csv
from thumbscale.sources.lines import Paths
from thumbscale.sources.rates_tsv import write_rates
from thumbscale.sources.records import Records
from thumbscale.sources.snapshots import replace_small_table
from thumbscale.spec import ALL, EXPORT_SPEC, HOUR_BANDS, POSITIONAL_SPEC, StudySpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Study:
    """Study results: the sorted ``reports``, the channel report computed in SQL, and the input partition count."""

    reports: DataFrame
    channel_report_in_sql: DataFrame
    n_partitions: int


@dataclass(frozen=True)
class Counters:
    kept: int
    skipped: int


def run_study(
    spark: SparkSession,
    exports: Paths,
    mode: str = "parallel",
    spec: StudySpec = EXPORT_SPEC,
    keep: Sequence[str] = (),
) -> Study:
    """Clean the exports, register the result as the SQL view ``reviews``, and report recommendation rates.

    The view contains the study columns and any listed in ``keep``. It is materialized so that later queries do not
    parse the CSV again. The channel report is computed with both SQL and the DataFrame API, and the results must match.
    """
    scan = scan_csv(spark, exports, mode)
    n_partitions = scan.n_partitions
    log.info("reading %s in %d partitions (%s mode)", exports, n_partitions, mode)

    output_cols = [*keep, "rec", "received_for_free", "store_purchase", "mins", "band"]
    input_cols = [*spec.columns, *(name for name in keep if name in scan.header)]
    reviews_df = clean(scan.table(input_cols), spec.for_header(scan.header))
    reviews_df = materialize_as_parquet(
        reviews_df.select(*map(column, output_cols)), "reviews"
    )
    register_reviews_view(reviews_df)
    sql_df = channel_rates_in_sql(spark).select(
        format_flag("received_for_free").alias("flag"), "n", "pos", "rate"
    )

    reports_df = checkpoint(study_reports(reviews_df))
    channel_report_df = reports_df.filter(col("report") == "channel").select(
        *sql_df.columns
    )
    if sorted(sql_df.collect()) != sorted(channel_report_df.collect()):
        raise RuntimeError(
            "the channel report differs between SQL and the DataFrame API"
        )
    return Study(reports_df, sql_df.orderBy("flag"), n_partitions)


def run_hours_study(
    spark: SparkSession, exports: Paths, spec: StudySpec = EXPORT_SPEC
) -> DataFrame:
    """Report ``loaded`` and ``kept`` record counts, then rates by ``channel`` and ``band_channel`` using hour bands.

    Parsing is permissive: missing trailing fields become null, and records are kept regardless of playtime, so they may
    have no band. Only truncated records and those with extra fields are not loaded. Rates are not rounded.
    """
    records = Records.of_files(spark, exports)
    loaded_df = records.all(spec.columns, text=False).filter(
        col("n_fields") <= len(records.header)
    )
    channel = when(isnotnull("rec"), format_flag("received_for_free")).alias("flag")
    hour_band = band(rescale("mins"), HOUR_BANDS).alias("band")
    counts_df = count_outcomes(
        cast_study_columns(loaded_df, spec.for_header(records.header)),
        [hour_band, channel],
    )

    valid_key = when(isnotnull("flag"), ALL)
    total_key = lit(ALL)
    report_keys = {
        "loaded": (total_key, total_key),
        "kept": (valid_key, valid_key),
        "channel": (valid_key, col("flag")),
        "band_channel": (col("band"), col("flag")),
    }
    exprs = [
        expr for report, key in report_keys.items() for expr in (lit(report), *key)
    ]
    long_df = counts_df.select(
        stack(lit(len(report_keys)), *exprs).alias("report", "band", "flag"), "n", "pos"
    )
    long_df = pad_missing_labels(
        long_df.dropna(subset=["band", "flag"]), "report", ["loaded", "kept"]
    ).fillna(ALL)
    rate = when(col("flag") != ALL, F.sum("pos") / F.sum("n"))
    reports_df = long_df.groupBy("report", "band", "flag").agg(
        zeroifnull(F.sum("n")).alias("n"), rate.alias("rate")
    )
    return reports_df.orderBy(
        array_position(lit(list(report_keys)), col("report")), "band", "flag"
    )


def count_rates(
    spark: SparkSession,
    exports: Paths,
    output: str,
    spec: StudySpec = POSITIONAL_SPEC,
    n_fields: int | None = None,
) -> Counters:
    """Write rates by exposure and band as TSV to a new directory, and return the kept and skipped record counts.

    Parsing is lenient: fields are read by position, extra fields are ignored, and minutes are integers. A record needs
    at least as many fields as the header. For files without a header, pass that count as ``n_fields``.
    """
    column_names = (
        None
        if n_fields is None
        else [f"column_{position}" for position in range(n_fields)]
    )
    validated_df = Records.of_files(spark, exports, column_names).validated(
        spec, allow_extra=True
    )
    is_valid = (col("status") == KEPT).alias("kept")
    counts_df = checkpoint(
        count_outcomes(validated_df, [is_valid, "received_for_free", "band"])
    )
    write_rates(counts_df.filter("kept"), output)

    totals = dict(counts_df.groupBy("kept").sum("n").collect())
    counters = Counters(kept=totals.get(True, 0), skipped=totals.get(False, 0))
    log.info("kept %d records and skipped %d", counters.kept, counters.skipped)
    return counters


def run_significance_tests(reviews_df: DataFrame) -> DataFrame:
    """Run the significance tests in one scan: free versus paid for ``all`` and per band, plus the ``purchase`` test.

    The ``purchase`` test treats external keys as the exposed group and excludes rows without a valid purchase flag.
    """

    def build_test(name: Column, exposed: Column) -> Column:
        return struct(name.alias("test"), exposed.alias("exposed"))

    is_free = col("received_for_free")
    is_external = ~col("store_purchase")
    tests = array(
        build_test(lit(ALL), is_free),
        build_test(col("band"), is_free),
        build_test(lit("purchase"), is_external),
    )
    counts_df = reviews_df.groupBy(
        "band", "received_for_free", "store_purchase", "rec"
    ).count()
    test_counts_df = counts_df.select(inline(tests), "rec", "count").dropna()
    return with_significance(
        build_contingency_tables(
            test_counts_df, ["test"], exposure="exposed", weight="count"
        )
    )


def publish_significance_tests(
    spark: SparkSession, exports: Paths, output: str, spec: StudySpec = EXPORT_SPEC
) -> DataFrame:
    """Run :func:`run_significance_tests` on the exports and overwrite the Parquet table at ``output``."""
    scan = scan_csv(spark, exports)
    return replace_small_table(
        run_significance_tests(
            clean(scan.table(spec.columns), spec.for_header(scan.header))
        ),
        output,
    )


def write_significance_report(counts_df: DataFrame, output: str) -> None:
    """Write one labelled text block per study and band to a new directory, sorted by study and then band."""
    significance_report(counts_df).orderBy("study_id", "label").select(
        "text"
    ).write.text(output)
