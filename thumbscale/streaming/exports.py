"""Streaming job that updates recommendation rates as CSV exports arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thumbscale.operators.cleaning import clean
from thumbscale.operators.rates import COUNT_COLUMNS, count_outcomes, with_rate
from thumbscale.sources.lines import (
    EXPORT_HEADER,
    TEXT_OPTIONS,
    Lines,
    create_scan_session,
    with_file_metadata,
)
from thumbscale.sources.records import Records
from thumbscale.spec import EXPORT_SPEC
from thumbscale.streaming.job import StreamJob


class ExportRates(StreamJob):
    """Computes cumulative rates per band and channel. Files must arrive atomically, for example through a rename.

    Spark's streaming CSV source would read each file with multi-line records in a single task. This job streams
    text lines instead and parses each batch in parallel into records of 23 string columns, dropping malformed ones.
    """

    def stream(self) -> DataFrame:
        reader = create_scan_session(self.spark).readStream.options(
            **TEXT_OPTIONS, **self.source_options
        )
        return with_file_metadata(reader.text(self.source))

    def write(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        records = Records.of_lines(Lines.from_text(batch_df, EXPORT_HEADER))
        reviews = clean(records.table(EXPORT_SPEC.columns), EXPORT_SPEC)
        totals = self.added_to_previous(
            count_outcomes(reviews, ["band", "received_for_free"]),
            batch_id,
            COUNT_COLUMNS,
        )
        with_rate(totals).write.parquet(path)

    def result(self) -> DataFrame:
        return self.snapshots.latest(
            "band string, received_for_free boolean, n bigint, pos bigint, rate double"
        )
