"""Detect licence statements with ordered signature rules, in built-in functions and without a shuffle.

A text's words are first intersected with the keywords of all signatures, and a signature's pattern only runs if its
keyword was found. Most texts have none and run no pattern at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from thumbscale.functions.columns import evaluate_once
from thumbscale.llm.expressions import let, split_normalized_words
from thumbscale.llm.frames import text_or_empty, with_struct_fields
from thumbscale.llm.license_signatures import SIGNATURES, Signature

_DETECTIONS_SCHEMA = "array<struct<label:string, start:bigint, end:bigint, rule:int, confidence:double, suppressed:boolean>>"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, all ``detections``, the sorted ``licenses`` of those that stand, and their best ``score``.

    A detection has a label, a start and an exclusive end in words from 0, the index of its ``rule`` and that rule's
    confidence. It is ``suppressed`` if a longer one contains it, or if one of an earlier rule overlaps it without
    lying inside it; so of two equal intervals the earlier rule wins.

    A null or empty text has no detections and scores 0. Rows are scanned one by one, so repeated rows get equal
    results. Added columns replace those of the same name.
    """

    def summary(n_words: Column, detections: Column) -> Column:
        standing = F.filter(detections, lambda detection: ~detection.suppressed)
        return struct(
            n_words.cast("long").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(standing["label"])).alias("licenses"),
            coalesce(array_max(standing["confidence"]), lit(0.0)).alias("score"),
        )

    def scan(words: Column) -> Column:
        keywords = array_intersect(
            words,
            _string_array_literal(
                sorted({signature.keyword for signature in signatures})
            ),
        )
        detections = let(
            keywords, lambda found: _match_signatures(words, found, signatures)
        )
        return let(detections, lambda found: summary(size(words), found))

    return with_struct_fields(
        docs, evaluate_once(let(split_normalized_words(text_or_empty(text_col)), scan))
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    """A constant array, built with one call into the JVM and not one per element."""
    return split(lit("\n".join(values)), "\n")


def _match_signatures(
    words: Column, keywords: Column, signatures: Sequence[Signature]
) -> Column:
    def matches_by_rule(numbered: Column) -> Column:
        return array(
            *(
                when(
                    array_contains(keywords, each.keyword),
                    regexp_extract_all(numbered, _build_pattern(each), 0),
                )
                for each in signatures
            )
        )

    # In "<0>mit<1>license<", a match tells its own position.
    numbered = concat(array_join(transform(words, _numbered), ""), lit("<"))
    intervals = flatten(
        array_compact(transform(let(numbered, matches_by_rule), _matches_to_intervals))
    )
    resolved = let(
        sort_array(intervals), lambda ordered: _resolve_overlaps(ordered, signatures)
    )
    return when(size(keywords) > 0, resolved).otherwise(
        array().cast(_DETECTIONS_SCHEMA)
    )


def _numbered(word: Column, position: Column) -> Column:
    return concat(lit("<"), position.cast("string"), lit(">"), word)


def _build_pattern(signature: Signature) -> Column:
    body = signature.pattern.replace(r"\w", "[^<>]").replace(" ", r"(?:<\d+>)")
    return lit(rf"<\d++>(?:{body})(?=<)")


def _matches_to_intervals(matches: Column, rule: Column) -> Column:
    def interval(match: Column) -> Column:
        start = regexp_extract(match, r"\d+", 0).cast("long")
        end = start + regexp_count(match, lit("<"))
        return struct(start.alias("start"), end.alias("end"), rule.alias("rule"))

    return transform(matches, interval)


def _resolve_overlaps(ordered: Column, signatures: Sequence[Signature]) -> Column:
    """Label intervals that are ordered by start, and decide which are suppressed.

    At most one interval per rule starts at a word. All that overlap one are therefore within (longest interval) times
    (rules that matched) places of it, which keeps a text with very many statements linear.
    """
    labels = _string_array_literal([signature.label for signature in signatures])
    confidences = _string_array_literal(
        [str(signature.confidence) for signature in signatures]
    ).cast("array<double>")
    longest = array_max(
        transform(ordered, lambda interval: interval.end - interval.start)
    )

    def resolve(own: Column, at: Column, reach: Column) -> Column:
        nearby = sequence(
            greatest(at - reach, lit(0)), least(at + reach, size(ordered) - 1)
        )
        return struct(
            labels[own.rule].alias("label"),
            own.start.alias("start"),
            own.end.alias("end"),
            own.rule.alias("rule"),
            confidences[own.rule].alias("confidence"),
            exists(nearby, lambda other: _suppresses(ordered[other], own)).alias(
                "suppressed"
            ),
        )

    reach = (longest * size(array_distinct(ordered["rule"]))).cast("int")
    return let(
        reach, lambda bound: transform(ordered, lambda own, at: resolve(own, at, bound))
    )


def _suppresses(other: Column, own: Column) -> Column:
    def encloses(outer: Column, inner: Column) -> Column:
        longer = outer.end - outer.start > inner.end - inner.start
        return (outer.start <= inner.start) & (inner.end <= outer.end) & longer

    overlaps = (other.start < own.end) & (own.start < other.end)
    return overlaps & (
        encloses(other, own) | ((other.rule < own.rule) & ~encloses(own, other))
    )
