"""Executor-side Arrow transforms that track quote state and assemble a block's lines into records.

Spark has no built-in operator for these steps. Window functions could implement them, but would shuffle all the
text. Input lines must be grouped by block and sorted within each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from thumbscale.operators.ordering import RANGE
from thumbscale.sources.quoting import QuoteRuns

Batches = Iterator[pa.RecordBatch]

_LINE_COLUMNS = ("line_id", "line_bytes", "line_text")
_FRAGMENT_SCHEMA = "struct<first_line: bigint, last_line: bigint, size: bigint, bytes: bigint, text: string>"
_PARSE_RESULT_SCHEMA = f"struct<ends_inside: boolean, n_records: bigint, head: {_FRAGMENT_SCHEMA}, tail: {_FRAGMENT_SCHEMA}>"

SPLIT_POINTS_SCHEMA = "array<struct<after_line: bigint, byte: bigint>>"


@dataclass(frozen=True)
class RecordFilter:
    """Flags the spans that are data records. If set, ``header`` must match each file's first span (not a record)."""

    header: Sequence[str] | None

    schema = "file_id bigint, part int, line_no bigint, n_lines bigint, is_record boolean, record_text string"

    def of(self, spans: pa.RecordBatch) -> pa.RecordBatch:
        """Validate headers and add ``is_record`` to a batch of spans. Incomplete spans have a null ``record_text``."""
        texts = spans["record_text"]
        quotes = QuoteRuns(texts)
        is_incomplete = texts.is_null().to_numpy(zero_copy_only=False)
        is_header = (spans["line_no"].to_numpy() == 1) & (self.header is not None)
        for row in spans.filter(is_header).to_pylist():
            actual = (row["record_text"] or "").removesuffix("\r")
            if actual.replace('"', "") != ",".join(self.header).replace('"', ""):
                raise ValueError(
                    f"all files must have the same header, but file {row['file_id']} has: {actual:.500}"
                )
        columns = {
            name: spans[name] for name in ("file_id", "part", "line_no", "n_lines")
        }
        columns["is_record"] = (quotes.not_empty() | is_incomplete) & ~is_header
        return pa.record_batch(columns | {"record_text": texts})


def summarise_blocks(lines: DataFrame, label: str, with_text: bool) -> DataFrame:
    """Return each block's size and its parse results starting ``from_outside`` and ``from_inside`` quotes.

    In each result, ``head`` ends a record from an earlier block and ``tail`` starts one that continues past this block.
    Byte counts come from ``line_bytes``, so the text may be compacted. The ``label`` column is passed through.
    """
    schema = f"""
        file bigint, {RANGE} bigint, {label} {dict(lines.dtypes)[label]}, first_line bigint, last_line bigint,
        size bigint, bytes bigint, from_outside {_PARSE_RESULT_SCHEMA}, from_inside {_PARSE_RESULT_SCHEMA}
    """
    input_df = lines.select("file", RANGE, label, "line_id", "line_bytes", "line_text")
    return input_df.mapInArrow(
        partial(_summarize_block_batches, label=label, with_text=with_text), schema
    )


def extract_block_spans(
    lines: DataFrame, wanted: RecordFilter, whole_files: bool = False
) -> DataFrame:
    """Return the spans contained in a single block, using the block's ``lines_before`` and ``starts_inside``.

    With ``whole_files``, each block is an entire file, and an unterminated final span is also returned as incomplete.
    """
    input_df = lines.select(
        "file", RANGE, "file_id", "part", "lines_before", "starts_inside", "line_text"
    )
    return input_df.mapInArrow(
        partial(_extract_spans, wanted=wanted, whole_files=whole_files), wanted.schema
    )


def find_block_split_points(lines: DataFrame, every: int) -> DataFrame:
    """Return each block's ``cuts``: the first span end at or after each multiple of ``every`` bytes in the file."""
    input_df = lines.select(
        "file",
        RANGE,
        "bytes_before",
        "starts_inside",
        "line_id",
        "line_bytes",
        "line_text",
    )
    return input_df.mapInArrow(
        partial(_find_split_points, every=every),
        f"file bigint, {RANGE} bigint, cuts {SPLIT_POINTS_SCHEMA}",
    )


def describe_spans(spans: DataFrame, wanted: RecordFilter) -> DataFrame:
    return spans.mapInArrow(
        lambda batches: map(wanted.of, filter(len, batches)), wanted.schema
    )


class _BlockParser:
    """Parses one block from a given initial quote state. ``tail`` buffers the lines of the currently open span."""

    def __init__(self, starts_inside: bool) -> None:
        self.inside = self._in_head = starts_inside
        self.head: list[pa.RecordBatch] = []
        self.tail: list[pa.RecordBatch] = []
        self.n_lines = self.n_records = 0

    def take(
        self, lines: pa.RecordBatch, quotes: QuoteRuns
    ) -> tuple[list[pa.RecordBatch], np.ndarray]:
        """Consume a batch and return the lines of the spans it completes, with their bounds as block line offsets.

        A span that began in an earlier block is stored in ``head`` instead of being returned.
        """
        is_span_end = ~quotes.inside_at(quotes.offsets[1:], self.inside)
        span_ends = np.flatnonzero(is_span_end) + 1
        line_offset = self.n_lines
        self.inside = not is_span_end[-1]
        self.n_lines += len(lines)
        self.n_records += int(np.sum(is_span_end & quotes.not_empty()))
        if not len(span_ends):
            self.tail.append(lines)
            return [], span_ends
        buffered, self.tail = self.tail, [lines[span_ends[-1] :]] if self.inside else []
        if self._in_head:
            self.head, self._in_head = [*buffered, lines[: span_ends[0]]], False
            return [lines[span_ends[0] : span_ends[-1]]], line_offset + span_ends
        return [*buffered, lines[: span_ends[-1]]], line_offset + np.append(
            -sum(map(len, buffered)), span_ends
        )

    def summary(self, with_text: bool) -> pa.Array:
        head = _build_fragment(self.head, with_text)
        tail = _build_fragment([] if self._in_head else self.tail, with_text)
        columns = {
            "ends_inside": [self.inside],
            "n_records": [self.n_records],
            "head": head,
            "tail": tail,
        }
        return pa.record_batch(columns).to_struct_array()


def _build_fragment(chunks: list[pa.RecordBatch], with_text: bool) -> pa.Array:
    numeric_fields = dict.fromkeys(
        ["first_line", "last_line", "size", "bytes"], pa.int64()
    )
    fragment = None
    if chunks:
        ids, sizes, lines = (
            pa.concat_arrays([chunk[name] for chunk in chunks])
            for name in _LINE_COLUMNS
        )
        text = _join_lines(lines, np.array([0, len(lines)]))[0] if with_text else None
        fragment = (ids[0], ids[-1], len(lines), pc.sum(sizes), text)
    return pa.array([fragment], pa.struct(numeric_fields | {"text": pa.string()}))


def _join_lines(lines: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds.astype(np.int32), lines),
        pa.scalar("\n", lines.type),
    )


def _iter_blocks(batches: Batches) -> Iterator[tuple[dict, Iterable[pa.RecordBatch]]]:
    """Group batches by block, yielding each block's metadata and its lines in chunks."""

    def iter_chunks() -> Batches:
        for batch in filter(len, batches):
            changes = (np.diff(batch["file"].to_numpy()) != 0) | (
                np.diff(batch[RANGE].to_numpy()) != 0
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise(
                    [0, *np.flatnonzero(changes) + 1, len(batch)]
                )
            )

    def get_block_metadata(chunk: pa.RecordBatch) -> dict:
        return {
            name: chunk[name][0].as_py()
            for name in chunk.schema.names
            if name not in _LINE_COLUMNS
        }

    return groupby(iter_chunks(), get_block_metadata)


def _summarize_block_batches(batches: Batches, label: str, with_text: bool) -> Batches:
    for block, chunks in _iter_blocks(batches):
        # A file's first block always starts outside quotes. For an unsplittable file it is the entire file,
        # so it must not be buffered as a head fragment.
        parsers = (
            [_BlockParser(False), _BlockParser(True)]
            if block[RANGE]
            else [_BlockParser(False)]
        )
        line_ids, n_bytes = [], 0
        for chunk in chunks:
            quotes = QuoteRuns(chunk["line_text"])
            for parser in parsers:
                parser.take(chunk, quotes)
            line_ids += [chunk["line_id"][0].as_py(), chunk["line_id"][-1].as_py()]
            n_bytes += pc.sum(chunk["line_bytes"]).as_py()
        values = {name: block[name] for name in ("file", RANGE, label)}
        values |= {
            "first_line": line_ids[0],
            "last_line": line_ids[-1],
            "size": parsers[0].n_lines,
            "bytes": n_bytes,
        }
        summaries = {
            "from_outside": parsers[0].summary(with_text),
            "from_inside": parsers[-1].summary(with_text),
        }
        yield pa.record_batch(
            {name: [value] for name, value in values.items()} | summaries
        )


def _find_split_points(batches: Batches, every: int) -> Batches:
    for block, chunks in _iter_blocks(batches):
        in_quotes = block["starts_inside"]
        byte_offset = block["bytes_before"]
        split_points = []
        last_multiple = byte_offset // every
        for chunk in chunks:
            quotes = QuoteRuns(chunk["line_text"])
            is_span_end = ~quotes.inside_at(quotes.offsets[1:], in_quotes)
            end_offsets = byte_offset + np.cumsum(
                chunk["line_bytes"].to_numpy(), dtype=np.int64
            )
            multiples = np.maximum.accumulate(
                np.append(last_multiple, is_span_end * (end_offsets // every))
            )
            for index in np.flatnonzero(np.diff(multiples)):
                split_points.append(
                    {
                        "after_line": chunk["line_id"][index].as_py(),
                        "byte": int(end_offsets[index]),
                    }
                )
            in_quotes = not is_span_end[-1]
            byte_offset = end_offsets[-1]
            last_multiple = multiples[-1]
        if split_points:
            yield pa.record_batch(
                {"file": [block["file"]], RANGE: [block[RANGE]], "cuts": [split_points]}
            )


def _extract_spans(
    batches: Batches, wanted: RecordFilter, whole_files: bool
) -> Batches:
    for block, chunks in _iter_blocks(batches):
        parser = _BlockParser(block["starts_inside"])
        for chunk in chunks:
            span_batches, bounds = parser.take(chunk, QuoteRuns(chunk["line_text"]))
            if len(bounds) > 1:
                lines = pa.concat_arrays([batch["line_text"] for batch in span_batches])
                yield wanted.of(
                    _build_span_batch(
                        block, bounds, _join_lines(lines, bounds - bounds[0])
                    )
                )
        if whole_files and parser.inside:
            bounds = parser.n_lines - np.array([sum(map(len, parser.tail)), 0])
            yield wanted.of(_build_span_batch(block, bounds, pa.nulls(1, pa.string())))


def _build_span_batch(
    block: dict, bounds: np.ndarray, texts: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file_id": np.full(len(texts), block["file_id"], np.int64),
            "part": pa.repeat(pa.scalar(block["part"], pa.int32()), len(texts)),
            "line_no": block["lines_before"] + 1 + bounds[:-1],
            "n_lines": np.diff(bounds),
            "record_text": texts,
        }
    )
