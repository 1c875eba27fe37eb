"""Score a corpus with a sharded language model by joining its trigrams to the sharded n-gram counts.

Texts are encoded as word IDs by the lexicon and processed in bundles of a few megabytes. A bundle sends each shard one
request with the trigrams assigned to it and receives one response with a partial sum per text. This avoids shuffling
texts or their IDs once per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from thumbscale.llm import arrays, ngram_shards
from thumbscale.llm.frames import text_or_empty, left_join_results
from thumbscale.llm.kneser_ney import (
    BIGRAMS,
    TRIGRAMS,
    LanguageModel,
    NgramLevel,
    Unigrams,
)
from thumbscale.llm.ngram_shards import (
    MESSAGE_SCHEMA,
    UNKNOWN,
    NGrams,
    shuffle_messages,
    build_message,
    iter_packet_rows,
)
from thumbscale.session import materialize_as_parquet, temporary_table

Batches = Iterator[pa.RecordBatch]

DEFAULT_PASSES = 4

# Log probabilities are summed as fixed-point integers so that the result does not depend on summation order.
_UNITS_PER_NAT = 1 << 16

# Message kinds, numbered to sort after the counts. A _ROSTER message lists the text hashes in a bundle.
_ROSTER, _REQUEST, _REPLY = range(TRIGRAMS + 1, TRIGRAMS + 4)


def with_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    passes: int = DEFAULT_PASSES,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's per-word ``perplexity``, including the end-of-text token. Texts with no words get null.

    The corpus is split by text hash and scored in ``passes`` sequential passes. More passes reduce peak shuffle
    space at the cost of extra input scans, and do not change the result.
    """
    text_hash = xxhash64(text_or_empty(text_col))
    texts = docs.select(
        text_hash.alias("text_hash"), text_or_empty(text_col).alias("text")
    )
    pass_results = []
    for pass_index in range(passes):
        encoded_df = model.lexicon.numbered(
            texts.filter(pmod("text_hash", lit(passes)) == pass_index)
        )
        with temporary_table(encoded_df, "numbered-texts") as bundles:
            pass_results.append(_compute_perplexities(bundles, model))
    return left_join_results(docs, text_hash, reduce(DataFrame.union, pass_results))


def _compute_perplexities(bundles: DataFrame, model: LanguageModel) -> DataFrame:
    schema = from_arrow_schema(MESSAGE_SCHEMA)
    replicas = model.replicas
    n_shards = model.n_shards
    requests = bundles.mapInArrow(
        partial(
            _build_requests, spread=model.spread, n_shards=n_shards, replicas=replicas
        ),
        schema,
    )

    replica_map = map_from_arrays(
        lit(list(replicas)), lit(list(replicas.values()))
    ).cast("map<long, long>")
    n_replicas = coalesce(try_element_at(replica_map, "shard"), lit(1))
    counts = model.counts.withColumn(
        "shard", explode(sequence("shard", n_replicas * n_shards - 1, lit(n_shards)))
    )

    handler = partial(
        _process_requests,
        unigrams=model.unigrams,
        discounts=model.discounts,
        n_unknown=model.n_unknown_types,
    )
    responses = shuffle_messages(
        counts.unionByName(requests, allowMissingColumns=True), "shard"
    ).mapInArrow(handler, schema)
    scores = shuffle_messages(responses, "bundle").mapInArrow(
        _aggregate_responses, "text_hash long, perplexity double"
    )
    return materialize_as_parquet(
        scores.groupBy("text_hash").agg(F.min("perplexity").alias("perplexity")),
        "perplexity",
    )


def _build_requests(
    batches: Batches, spread: Broadcast, n_shards: int, replicas: dict[int, int]
) -> Batches:
    """Build per-shard requests containing each text's distinct trigrams, their counts and delta-encoded text indices.

    Requests also include the lexicon's count for the last word of each trigram.
    """
    n_replicas = np.ones(n_shards, np.int64)
    n_replicas[list(replicas)] = list(replicas.values())
    for row in iter_packet_rows(batches):
        bundle, (text_hashes, n_words, _) = row["bundle"], ngram_shards.unpack(
            row["roster"]
        )
        yield build_message(bundle % n_shards, bundle, _ROSTER, text_hashes.tobytes())

        word_ids, lexicon_counts = ngram_shards.unpack(row["packet"])
        ngrams, text_indices = ngram_shards.trigrams(word_ids, n_words)
        lexicon_counts, offsets = ngram_shards.padded(lexicon_counts, n_words, 0)
        keys = ngrams.keyed()[1]
        order = np.empty_like(text_indices)
        for rows in arrays.iter_equal_runs(text_indices):
            order[rows] = rows.start + np.argsort(keys[rows])
        starts = np.flatnonzero(
            arrays.mark_run_starts(keys[order]) | arrays.mark_run_starts(text_indices)
        )
        distinct = order[starts]
        counts = np.diff(starts, append=len(keys))
        ngrams = ngrams[distinct]
        text_indices = text_indices[distinct]
        lexicon_counts = lexicon_counts[offsets[distinct] + 2]
        for shard, rows in ngram_shards.group_rows_by_shard(
            ngram_shards.assign_context_shards(ngrams, spread.value, n_shards)
        ):
            index_deltas = np.diff(text_indices[rows], prepend=0)
            packet = ngram_shards.pack_ngrams(
                ngrams[rows], counts[rows], index_deltas, lexicon_counts[rows]
            )
            yield build_message(
                shard + n_shards * ((bundle >> 32) % n_replicas[shard]),
                bundle,
                _REQUEST,
                packet,
            )


def _process_requests(
    batches: Batches,
    unigrams: Broadcast,
    discounts: dict[int, np.ndarray],
    n_unknown: int,
) -> Batches:
    """Load each shard's counts, which sort first, then stream its requests and score them against those counts."""
    empty_level = NgramLevel(
        *ngram_shards.aggregate_count_packets([]), discounts[TRIGRAMS]
    )
    for shard, shard_rows in groupby(iter_packet_rows(batches), itemgetter("shard")):
        levels = {BIGRAMS: empty_level, TRIGRAMS: empty_level}
        for kind, rows in groupby(shard_rows, itemgetter("kind")):
            if kind in levels:
                levels[kind] = NgramLevel(
                    *ngram_shards.aggregate_count_packets(
                        row["packet"] for row in rows
                    ),
                    discounts[kind],
                )
            elif kind == _ROSTER:
                yield from (build_message(**row) for row in rows)
            else:
                for row in rows:
                    response = _score_request(
                        row["packet"], levels, unigrams.value, n_unknown
                    )
                    yield build_message(shard, row["bundle"], _REPLY, response)


def _score_request(
    request: bytes, levels: dict[int, NgramLevel], unigrams: Unigrams, n_unknown: int
) -> bytes:
    ngrams, counts, index_deltas, lexicon_counts = ngram_shards.unpack_ngrams(request)
    probability = levels[BIGRAMS].interpolate(
        ngrams.bigrams(), unigrams.probabilities(ngrams.w, lexicon_counts)
    )
    probability = levels[TRIGRAMS].interpolate(ngrams, probability) / np.where(
        ngrams.w == UNKNOWN, n_unknown + 1, 1
    )
    scaled_nll = (
        np.rint(-np.log(probability) * _UNITS_PER_NAT).astype(np.int64) * counts
    )
    starts = np.flatnonzero(arrays.mark_run_starts(np.cumsum(index_deltas)))
    return ngram_shards.pack(
        index_deltas[starts],
        np.add.reduceat(scaled_nll, starts),
        np.add.reduceat(counts, starts),
    )


def _aggregate_responses(batches: Batches) -> Batches:
    for _, rows in groupby(iter_packet_rows(batches), itemgetter("bundle")):
        text_hashes = np.frombuffer(next(rows)["packet"], np.int64)
        sums = np.zeros((2, len(text_hashes)), np.int64)
        for row in rows:
            if row["kind"] == _REPLY:
                index_deltas, *partial_sums = ngram_shards.unpack(row["packet"])
                sums[:, np.cumsum(index_deltas)] += partial_sums
        has_words = sums[1] > 0
        scaled_nll, n_words = sums[:, has_words]
        yield pa.record_batch(
            {
                "text_hash": text_hashes[has_words],
                "perplexity": np.exp(scaled_nll / n_words / _UNITS_PER_NAT),
            }
        )
