"""Encode word trigrams as integers, shard them, and shuffle them as compressed packets instead of individual rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from thumbscale.llm import arrays

ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
UNKNOWN, BOUNDARY, FIRST_WORD = range(3)

PACKET_SCHEMA = "shard long, packet binary"
MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bundle": pa.int64(),
        "kind": pa.int32(),
        "packet": pa.binary(),
    }
)

# Text is sharded in batches of this size. Larger batches produce packets that compress better.
SHARDING_BATCH_BYTES = 4 << 20


class IntHashIndex:
    """A hash index that maps distinct integer keys to their positions, or to -1 for missing keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self._index = pd.Index(arrays.mix64(keys))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(arrays.mix64(keys))


@dataclass(frozen=True)
class NGrams:
    """Trigrams (u, v, w) stored as parallel arrays of word IDs. A bigram (v, w) has u = 0."""

    u: np.ndarray
    v: np.ndarray
    w: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> NGrams:
        return NGrams(self.u[rows], self.v[rows], self.w[rows])

    def bigrams(self) -> NGrams:
        return NGrams(np.zeros_like(self.u), self.v, self.w)

    def contexts(self) -> np.ndarray:
        return self.v << ID_BITS | self.u

    def keyed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct contexts and a sort key per n-gram that packs its context index and last word ID."""
        contexts, context_indices = np.unique(self.contexts(), return_inverse=True)
        return contexts, context_indices << ID_BITS | self.w

    @classmethod
    def of_keys(cls, contexts: np.ndarray, keys: np.ndarray) -> NGrams:
        key_contexts = contexts[keys >> ID_BITS]
        return cls(
            key_contexts & ID_MASK, key_contexts >> ID_BITS & ID_MASK, keys & ID_MASK
        )


def padded(
    values: np.ndarray, n_words: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad per-word values twice before and once after each text. Return the result and the trigram start offsets."""
    offsets = arrays.lengths_to_offsets(n_words + 3)
    padded_values = np.full(offsets[-1], pad_value, np.int64)
    padded_values[arrays.concat_ranges(offsets[:-1] + 2, n_words)] = values
    return padded_values, arrays.concat_ranges(offsets[:-1], n_words + (n_words > 0))


def trigrams(word_ids: np.ndarray, n_words: np.ndarray) -> tuple[NGrams, np.ndarray]:
    """Return the trigrams ending at each word and at the end of each non-empty text, with their text indices."""
    word_ids, starts = padded(word_ids, n_words, BOUNDARY)
    text_indices = np.repeat(np.arange(len(n_words)), n_words + (n_words > 0))
    return (
        NGrams(word_ids[starts], word_ids[starts + 1], word_ids[starts + 2]),
        text_indices,
    )


def assign_context_shards(
    ngrams: NGrams, spread: np.ndarray, n_shards: int
) -> np.ndarray:
    """Assign each trigram to a shard by context. Contexts ending in word v are salted across ``spread[v]`` shards.

    The last entry of ``spread`` applies to all higher word IDs.
    """
    return (
        _hash(ngrams.v) % n_shards
        + _hash(ngrams.u) % spread.take(ngrams.v, mode="clip")
    ) % n_shards


def assign_backoff_shards(
    ngrams: NGrams, spread: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each bigram to every shard whose trigrams can back off to it. Return the bigram indices and shards."""
    fanouts = spread.take(ngrams.v, mode="clip")
    return (
        np.repeat(np.arange(len(fanouts)), fanouts),
        arrays.concat_ranges(_hash(ngrams.v) % n_shards, fanouts) % n_shards,
    )


def assign_hash_shards(bigrams: NGrams, n_shards: int) -> np.ndarray:
    return _hash(bigrams.v << ID_BITS | bigrams.w) % n_shards


def _hash(values: np.ndarray) -> np.ndarray:
    return (arrays.mix64(values) >> np.uint64(1)).view(np.int64)


def pack(*columns: np.ndarray) -> bytes:
    """Serialize integer columns into a packet. Byte planes are compressed separately because their entropies differ."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        widths = [
            (int(values.astype(np.uint64).max(initial=0)).bit_length() + 7) // 8
            for values in columns
        ]
        stream.write(
            len(columns[0]).to_bytes(8, "little") + bytes([len(widths), *widths])
        )
        for values, width in zip(columns, widths, strict=True):
            for byte_index in range(width):
                stream.write((values >> 8 * byte_index).astype(np.uint8))
                stream.flush()
    return sink.getvalue().to_pybytes()


def unpack(packet: bytes) -> list[np.ndarray]:
    with pa.CompressedInputStream(pa.BufferReader(packet), "zstd") as stream:
        n_rows = int.from_bytes(stream.read(8), "little")
        columns = []
        for width in stream.read(stream.read(1)[0]):
            columns.append(np.zeros(n_rows, np.int64))
            for byte_index in range(width):
                columns[-1] |= (
                    np.frombuffer(stream.read(n_rows), np.uint8).astype(np.int64)
                    << 8 * byte_index
                )
    return columns


def pack_ngrams(ngrams: NGrams, *columns: np.ndarray) -> bytes:
    return pack(ngrams.u, ngrams.v, ngrams.w, *columns)


def unpack_ngrams(packet: bytes) -> tuple:
    u, v, w, *columns = unpack(packet)
    return NGrams(u, v, w), *columns


def build_message(shard: int, bundle: int, kind: int, packet: bytes) -> pa.RecordBatch:
    return pa.record_batch([[shard], [bundle], [kind], [packet]], MESSAGE_SCHEMA)


def shuffle_messages(messages: DataFrame, partition_col: str) -> DataFrame:
    return messages.repartition(partition_col).sortWithinPartitions(
        partition_col, "kind"
    )


def iter_packet_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in arrays.split_batches(batches, "packet")
        for row in batch.to_pylist()
    )


def group_rows_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    return (
        (int(shards[order[run.start]]), order[run])
        for run in arrays.iter_equal_runs(shards[order])
    )


def build_count_packets(
    shards: np.ndarray, ngrams: NGrams, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one (``shard``, ``packet``) row for each shard that has counts assigned to it."""
    for shard, rows in group_rows_by_shard(shards):
        yield pa.record_batch(
            {"shard": [shard], "packet": [pack_ngrams(ngrams[rows], counts[rows])]}
        )


def aggregate_ngram_counts(
    ngrams: NGrams, counts: np.ndarray
) -> tuple[NGrams, np.ndarray]:
    """Return the distinct n-grams, sorted by context, and their summed counts."""
    contexts, keys = ngrams.keyed()
    order = np.argsort(keys)
    starts = np.flatnonzero(arrays.mark_run_starts(keys[order]))
    return NGrams.of_keys(contexts, keys[order[starts]]), np.add.reduceat(
        counts[order], starts
    )


def aggregate_count_packets(packets: Iterable[bytes]) -> tuple[NGrams, np.ndarray]:
    """Merge count packets with :func:`aggregate_ngram_counts`. Memory scales with the number of distinct n-grams."""
    partial_counts = [[np.empty(0, np.int64)] * 4]
    n_pending = 0
    for packet in packets:
        partial_counts.append(unpack(packet))
        n_pending += len(partial_counts[-1][0])
        if n_pending > max(len(partial_counts[0][0]), 1_000_000):
            ngrams, counts = _merge_partial_counts(partial_counts)
            partial_counts = [[ngrams.u, ngrams.v, ngrams.w, counts]]
            n_pending = 0
    return _merge_partial_counts(partial_counts)


def _merge_partial_counts(partial_counts: list) -> tuple[NGrams, np.ndarray]:
    *word_ids, counts = (
        np.concatenate(columns) for columns in zip(*partial_counts, strict=True)
    )
    return aggregate_ngram_counts(NGrams(*word_ids), counts)
