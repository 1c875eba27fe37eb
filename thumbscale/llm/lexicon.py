"""Encode texts as word ids by joining them with a sharded vocabulary of any size.

Texts are processed in bundles of a few megabytes. Each bundle sends one lookup request per shard with that shard's
deduplicated words, so frequent words do not skew the shard load.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from thumbscale.llm import arrays, ngram_shards
from thumbscale.llm.ngram_shards import (
    SHARDING_BATCH_BYTES,
    MESSAGE_SCHEMA,
    IntHashIndex,
    shuffle_messages,
    build_message,
    pack,
    iter_packet_rows,
    unpack,
)
from thumbscale.llm.symbols import Words

Batches = Iterator[pa.RecordBatch]

# Message kinds, in arrival order.
_ENTRIES, _QUESTION, _ROSTER, _WORDS, _ANSWER = range(5)


@dataclass(frozen=True)
class Lexicon:
    """A sharded vocabulary. ``entries`` has the ``word`` hash, then non-negative integer value columns, id first."""

    entries: DataFrame
    n_shards: int

    def numbered(self, texts: DataFrame) -> DataFrame:
        """Encode the ``text`` column, returning one row per ``bundle`` with two packed columns.

        ``roster`` holds each distinct text's hash, word count and number of occurrences. ``packet`` holds the
        concatenated lexicon values for all words in those texts. Out-of-vocabulary words map to 0.
        """
        schema = from_arrow_schema(MESSAGE_SCHEMA)
        n_values = len(self.entries.columns) - 1
        # Sort first so that task retries produce identical bundles.
        sorted_texts = texts.select(
            xxhash64("text").alias("text_hash"), "text"
        ).sortWithinPartitions("text_hash")
        requests = sorted_texts.mapInArrow(
            partial(_build_lookup_requests, n_shards=self.n_shards), schema
        )
        entries = self.entries.mapInArrow(
            partial(_partition_entries, n_shards=self.n_shards), schema
        )
        responses = shuffle_messages(entries.union(requests), "shard").mapInArrow(
            partial(_resolve_lookup_requests, n_values=n_values), schema
        )
        merge_responses = partial(_merge_lookup_responses, n_values=n_values)
        return shuffle_messages(responses, "bundle").mapInArrow(
            merge_responses, "bundle long, roster binary, packet binary"
        )


def _partition_entries(batches: Batches, n_shards: int) -> Batches:
    for batch in batches:
        columns = np.stack([column.to_numpy() for column in batch.columns])
        for shard, rows in ngram_shards.group_rows_by_shard(columns[0] % n_shards):
            yield build_message(shard, 0, _ENTRIES, pack(*columns[:, rows]))


def _build_lookup_requests(batches: Batches, n_shards: int) -> Batches:
    """Dictionary-encode each bundle's words and emit per-shard requests of word hashes and delta-encoded local ids."""
    for batch_index, batch in enumerate(
        arrays.split_batches(batches, "text", SHARDING_BATCH_BYTES)
    ):
        text_hashes = batch["text_hash"].to_numpy()
        bundle_key = np.append(
            text_hashes, [TaskContext.get().partitionId(), batch_index]
        )
        bundle_id = int.from_bytes(
            blake2b(bundle_key.tobytes(), digest_size=8).digest(), "little", signed=True
        )

        run_starts = np.flatnonzero(arrays.mark_run_starts(text_hashes))
        words = Words(batch["text"].take(run_starts))
        local_ids, word_hashes = pd.factorize(words.hashes().view(np.int64))
        text_metadata = pack(
            text_hashes[run_starts],
            np.diff(words.bounds),
            np.diff(run_starts, append=len(text_hashes)),
        )
        yield build_message(bundle_id % n_shards, bundle_id, _ROSTER, text_metadata)
        yield build_message(bundle_id % n_shards, bundle_id, _WORDS, pack(local_ids))
        for shard, rows in ngram_shards.group_rows_by_shard(word_hashes % n_shards):
            yield build_message(
                shard,
                bundle_id,
                _QUESTION,
                pack(word_hashes[rows], np.diff(rows, prepend=0)),
            )


def _resolve_lookup_requests(batches: Batches, n_values: int) -> Batches:
    """Build a hash index from each shard's entries, which arrive first, then probe it with the streamed requests."""
    oov_values = np.zeros((n_values, 1), np.int64)
    for shard, shard_rows in groupby(iter_packet_rows(batches), itemgetter("shard")):
        lookup = IntHashIndex(np.empty(0, np.int64))
        values = oov_values
        for kind, rows in groupby(shard_rows, itemgetter("kind")):
            if kind == _ENTRIES:
                entries = np.hstack([unpack(row["packet"]) for row in rows])
                lookup = IntHashIndex(entries[0])
                values = np.hstack([entries[1:], oov_values])
            elif kind == _QUESTION:
                for row in rows:
                    word_hashes, id_deltas = unpack(row["packet"])
                    yield build_message(
                        shard,
                        row["bundle"],
                        _ANSWER,
                        pack(id_deltas, *values[:, lookup(word_hashes)]),
                    )
            else:
                yield from (build_message(**row) for row in rows)


def _merge_lookup_responses(batches: Batches, n_values: int) -> Batches:
    for bundle_id, rows in groupby(iter_packet_rows(batches), itemgetter("bundle")):
        text_metadata, (local_ids,) = next(rows)["packet"], unpack(next(rows)["packet"])
        values = np.full((n_values, local_ids.max(initial=-1) + 1), -1, np.int64)
        for row in rows:
            id_deltas, *response_values = unpack(row["packet"])
            values[:, np.cumsum(id_deltas)] = response_values
        if (values < 0).any():
            raise ValueError("the input changed while it was being read")
        packet = pack(*(column[local_ids] for column in values))
        yield pa.record_batch(
            {"bundle": [bundle_id], "roster": [text_metadata], "packet": [packet]}
        )
