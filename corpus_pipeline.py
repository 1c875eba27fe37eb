"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact PII and tokenize.

Each stage is materialized as Parquet in the shared directory before the next reads it, so losing an executor only
reruns tasks of the current stage. Every stage except the last returns the same columns as its input, including any
extra columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from thumbscale.llm.bpe import Vocabulary, round_trip
from thumbscale.llm.decontamination import drop_contaminated
from thumbscale.llm.frames import text_or_empty
from thumbscale.llm.near_dedup import drop_near_duplicates
from thumbscale.llm.pii import redact_pii
from thumbscale.llm.quality_rules import drop_low_quality
from thumbscale.session import build_session, materialize_as_parquet
from thumbscale.sources.tables import load


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster and drop duplicate rows. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``round_trip_ok`` decoding check. Null or empty text has no tokens."""
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trip_ok": col("decoded") == text_or_empty("text").cast("binary"),
    }
    return (
        round_trip(docs, Vocabulary.from_file())
        .withColumns(derived_columns)
        .drop("decoded")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the result."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and store it with its token ids."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the new folder to write")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
