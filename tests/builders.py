"""Builders for small test inputs. All reviews, authors and games are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thumbscale.operators.cleaning import clean
from thumbscale.session import build_session
from thumbscale.sources.lines import EXPORT_HEADER
from thumbscale.sources.tables import SCHEMAS

HEADER_LINE = ",".join(EXPORT_HEADER)


def start_session(base_dir: Path) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Tests run many short queries, so use only the C1 JIT compiler for its faster warm-up.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        # Results must not depend on the session time zone, so it deliberately differs from the data's.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def review(
    free: object = False,
    recommends: object = True,
    minutes: object = 100,
    **overrides: object,
) -> dict:
    """Build a raw review. ``free``, ``recommends`` and ``minutes`` are converted to strings unless ``None``."""
    values = {
        "received_for_free": free,
        "recommended": recommends,
        "playtime_at_review": minutes,
    }
    string_values = {
        name: None if value is None else str(value) for name, value in values.items()
    }
    return {
        "app_id": 1,
        "store_purchase": "True",
        "lang": "en",
        **string_values,
        **overrides,
    }


def numbered(reviews: Iterable[dict], start: int = 1, step: int = 3) -> list[dict]:
    """Assign a ``seq`` and a ``review_id`` to each review, preserving existing values."""
    return [
        {"seq": start + step * index, "review_id": start + index, **row}
        for index, row in enumerate(reviews)
    ]


def raw_reviews(spark: SparkSession, reviews: Iterable[dict]) -> DataFrame:
    return frame(spark, numbered(reviews), SCHEMAS["raw_reviews"])


def make_clean_reviews(spark: SparkSession, reviews: Iterable[dict]) -> DataFrame:
    return clean(raw_reviews(spark, reviews))


def make_event(
    event_id: int,
    review_id: int,
    updated_day: int | None = 1,
    received_day: int = 1,
    **overrides: object,
) -> dict:
    """Build a review feed event dated January 2021."""
    updated_at = None if updated_day is None else datetime(2021, 1, updated_day)
    ids = {"event_id": event_id, "review_id": review_id}
    return {
        **ids,
        "updated_at": updated_at,
        "received_at": datetime(2021, 1, received_day, 12),
        **review(**overrides),
    }


def write_feed_file(feed_dir: Path, name: str, events: Iterable[dict]) -> None:
    """Write the events to a single Parquet file in the feed directory."""
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(events, SCHEMAS["review_feed"]), feed_dir / f"{name}.parquet"
    )


def make_record_fields(
    seq: int = 1, body: str = "fine", **overrides: object
) -> list[str]:
    """Return the 23 fields of a valid export record. Extra keyword arguments are passed to :func:`review`."""
    row = {
        "seq": seq,
        "review_id": seq,
        "body": body,
        "author.last_played": 1,
        **review(**overrides),
    }
    row["author.playtime_at_review"] = row["playtime_at_review"]
    return ["" if row.get(name) is None else str(row[name]) for name in EXPORT_HEADER]


def csv_text(fields: Sequence[str], quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize one record with ``csv.writer``, omitting the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def record(seq: int = 1, body: str = "fine", **overrides: object) -> str:
    return csv_text(make_record_fields(seq, body, **overrides))


def write_export(
    path: Path,
    records: Iterable[str],
    header: str = HEADER_LINE,
    line_terminator: str = "\n",
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(text + line_terminator for text in [header, *records]).encode()
    )
    return str(path)
