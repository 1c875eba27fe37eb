"""Queries that run each operator on a full table in ``tables_dir``, replacing long outputs with SHA-256 digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from thumbscale.llm.bpe import Vocabulary, round_trip
from thumbscale.llm.decontamination import find_contamination
from thumbscale.llm.html_extraction import extract_main_text
from thumbscale.llm.kneser_ney import train
from thumbscale.llm.license_signatures import FAMILY_SIGNATURES, SIGNATURES
from thumbscale.llm.licenses import scan_licenses
from thumbscale.llm.near_dedup import SimilarityConfig, find_near_duplicates
from thumbscale.llm.pii import find_pii
from thumbscale.llm.quality_classifier import (
    classify_by_perplexity,
    select_trusted_documents,
)
from thumbscale.llm.quality_rules import (
    REPEATED_PASSAGES,
    TOO_SHORT,
    apply_quality_rules,
)
from thumbscale.llm.substring_dedup import remove_repeated_words
from thumbscale.llm.suffix_dedup import remove_repeated_bytes
from thumbscale.sources.tables import load

_BASE_PII_KINDS = ("email", "ip", "card", "phone")


def _sha256(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(name)


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles_df = extract_main_text(load(spark, tables_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-grams and a digest of the remaining text."""
    deduped_df = remove_repeated_words(load(spark, tables_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept_sha256")
    )


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents, marking the worst 10% per language as not kept."""
    docs = load(spark, tables_dir, "documents")
    model = train(select_trusted_documents(docs, load(spark, tables_dir, "labels")))
    return classify_by_perplexity(docs, model).select(
        "doc_id", "lang", "perplexity", "max_perplexity", "kept"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    return round_trip(
        load(spark, tables_dir, "documents"), Vocabulary.from_file()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " "), "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings. Return the removed byte and span counts and a digest of the remainder."""
    return remove_repeated_bytes(load(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes", "kept_sha256"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's license labels. The base columns cover all mentions of the four main license families."""
    family_rule_ids = [SIGNATURES.index(signature) for signature in FAMILY_SIGNATURES]
    base_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(family_rule_ids)
    )
    return scan_licenses(load(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(base_detections["label"], "licenses")), ","
        ).alias("labels"),
        "score",
    )


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark 10-grams, with a count and digest of the matched items."""
    return find_contamination(
        load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts and rule results. ``base_failed`` flags texts that are too short or repetitive."""
    return apply_quality_rules(load(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap(
            "failed_rules", lit([TOO_SHORT.name, REPEATED_PASSAGES.name])
        ).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles and flag the one kept from each cluster."""
    clustered_df = find_near_duplicates(
        load(spark, tables_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def pii_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(load(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_KINDS
        ),
        _sha256(format_spans(filter_spans(*_BASE_PII_KINDS)), "base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )
