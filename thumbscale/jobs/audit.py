"""Audit which records are dropped when reading CSV exports, and how that affects the results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from thumbscale.functions.banding import count_boundaries_below
from thumbscale.functions.columns import column
from thumbscale.functions.statistics import CELLS, get_contingency_table
from thumbscale.operators.cleaning import KEPT
from thumbscale.operators.contingency import (
    cell_counts,
    build_contingency_tables,
    with_difference,
)
from thumbscale.operators.quality import count_by_status
from thumbscale.operators.subsets import PREFIX_SIZES
from thumbscale.operators.totals import with_subtotals
from thumbscale.sources.csv_files import CsvScan, scan_csv
from thumbscale.sources.lines import Paths
from thumbscale.sources.records import Records
from thumbscale.spec import EXPORT_SPEC, StudySpec


def count_records_by_status(
    records: Records, spec: StudySpec = EXPORT_SPEC
) -> DataFrame:
    """Count the valid records and those skipped by each validation rule."""
    return count_by_status(records.validated(spec))


def find_field_count_mismatches(records: Records) -> DataFrame:
    """Return complete records with the wrong field count, flagging those that pass if extra fields are allowed."""
    mismatched_df = records.all().filter(col("n_fields") != len(records.header))
    kept_if_lenient = records.has_width(allow_extra=True).alias("kept_if_lenient")
    return mismatched_df.select(
        "file_id", "line_no", "n_fields", "record_text", kept_if_lenient
    )


def compute_effect_by_record_shape(
    records: Records, spec: StudySpec = EXPORT_SPEC
) -> DataFrame:
    """Compute the effect for valid ``single_line`` records, which a linewise read keeps, and ``multi_line`` records."""
    shape = (
        when(col("n_lines") == 1, "single_line").otherwise("multi_line").alias("shape")
    )
    tables_df = build_contingency_tables(
        records.validated(spec).filter(col("status") == KEPT), [shape, "band"]
    )
    return with_difference(with_subtotals(tables_df, ["shape", "band"], CELLS))


def compare_read_modes(
    spark: SparkSession, exports: Paths, parts: Paths | None = None
) -> DataFrame:
    """Read the exports in each mode and report its kept, lost and spurious record counts and its partition count.

    The parallel read is the baseline. Records are compared by a hash of their file id and fields, counting duplicates,
    so lost and spurious records do not cancel out. If ``parts`` gives the same exports split into part files, the
    multiline mode reads those instead. Headers repeated in later parts are excluded from ``physical_lines``.
    """
    baseline = Records.of_files(spark, exports)
    scans = {"multiline": scan_csv(spark, parts or exports, "multiline")}
    scans["linewise"] = scan_csv(spark, exports, "linewise")
    scans["parallel"] = CsvScan.of(baseline)
    row_hash = xxhash64(
        "file_id", *(coalesce(column(name), lit("")) for name in baseline.header)
    ).alias("record")
    hashed_dfs = [
        scan.table(None).select(lit(mode).alias("mode"), row_hash)
        for mode, scan in scans.items()
    ]
    count_exprs = [count_if(col("mode") == mode).alias(mode) for mode in scans]
    has_repeated_header = (col("part") > 0) & (col("lines_before") == 0)
    n_lines = (
        baseline.blocks.table.agg(
            F.sum("size") - count_if(has_repeated_header)
        ).first()[0]
        or 0
    )

    def sum_positive(count: Column) -> Column:
        return zeroifnull(F.sum(greatest(count, lit(0))))

    def build_mode_metrics(mode: str) -> Column:
        return struct(
            lit(mode).alias("read_mode"),
            lit(n_lines).cast("long").alias("physical_lines"),
            sum_positive(col(mode)).alias("records_kept"),
            sum_positive(col("parallel") - col(mode)).alias("records_lost"),
            sum_positive(col(mode) - col("parallel")).alias("records_false"),
            lit(max(scans[mode].n_partitions, 1)).alias("scan_partitions"),
        )

    counts_df = reduce(DataFrame.union, hashed_dfs).groupBy("record").agg(*count_exprs)
    return counts_df.agg(array(*map(build_mode_metrics, scans)).alias("audits")).select(
        inline("audits")
    )


def compute_effect_by_line_prefix(
    records: Records, sizes: Sequence[int] = PREFIX_SIZES, spec: StudySpec = EXPORT_SPEC
) -> DataFrame:
    """Compute the effect for each whole file and for each shorter prefix (the header plus ``n_lines`` lines).

    A prefix may end inside a review (``ends_in_quotes``), which drops only that record. Prefixes are not materialized:
    records are counted once, grouped by the smallest prefixes that contain their first and last lines.
    """
    sizes = sorted(set(sizes))
    validated_df = records.validated(spec, every_span=True)
    # Line numbers exclude the header. Prefixes are identified by their index in ``sizes``, with the whole file last.
    first_line = col("line_no") - 1
    last_line = col("line_no") + col("n_lines") - 2
    sentinel = len(sizes) + 1
    counts_df = validated_df.groupBy(
        "file_id",
        count_boundaries_below(first_line, sizes).alias("begun_from"),
        when(col("complete"), count_boundaries_below(last_line, sizes))
        .otherwise(sentinel)
        .alias("whole_from"),
    ).agg(
        F.max(last_line).alias("last"),
        *cell_counts(outcome=when(col("status") == KEPT, col("rec"))),
    )

    lines_in_file = col("lines_in_file")
    prefix_index = col("index")
    smaller_sizes = F.filter(
        lit(sizes).cast("array<bigint>"), lambda size: size < lines_in_file
    )
    prefix_sizes = array_append(smaller_sizes, lines_in_file)
    is_complete = col("whole_from") <= prefix_index
    tables_df = (
        counts_df.withColumn(
            "lines_in_file", F.max("last").over(Window.partitionBy("file_id"))
        )
        .select("*", posexplode(prefix_sizes).alias("index", "n_lines"))
        .groupBy("file_id", "n_lines")
        .agg(
            bool_or((col("begun_from") <= prefix_index) & ~is_complete).alias(
                "ends_in_quotes"
            ),
            *(
                F.sum(when(is_complete, col(name)).otherwise(0)).alias(name)
                for name in CELLS
            ),
        )
    )
    return with_difference(tables_df.withColumn("n", get_contingency_table().n)).drop(
        *CELLS
    )
