"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

All training text is counted without pruning, so the counts are stored in a table and never broadcast. Each shard holds
the trigrams for a subset of contexts and the bigrams they back off to. The vocabulary is also a table, which is joined
with the texts (:mod:`thumbscale.llm.lexicon`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    zeroifnull,
)

from thumbscale.llm import arrays, ngram_shards
from thumbscale.llm.frames import get_shuffle_partitions, text_or_empty
from thumbscale.llm.lexicon import Lexicon
from thumbscale.llm.ngram_shards import (
    SHARDING_BATCH_BYTES,
    FIRST_WORD,
    ID_BITS,
    PACKET_SCHEMA,
    UNKNOWN,
    NGrams,
    IntHashIndex,
    iter_packet_rows,
)
from thumbscale.llm.symbols import Words
from thumbscale.session import materialize_as_parquet, temporary_table

Batches = Iterator[pa.RecordBatch]

_SHARD_WORDS = 500_000
# Unigram counts for ids below this are broadcast; the rest come from the lexicon join. Does not affect results.
_HOT_IDS = 1 << 16
# Fallback discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
_PLAIN_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

BIGRAMS, TRIGRAMS = 2, 3


@dataclass(frozen=True)
class Unigrams:
    """The unigram distribution. ``hot_counts`` is indexed by id with a trailing 0; ``floor`` is the uniform term."""

    hot_counts: np.ndarray
    discounts: np.ndarray
    total: int
    floor: float

    def probabilities(self, ids: np.ndarray, cold_counts: np.ndarray) -> np.ndarray:
        counts = self.hot_counts.take(ids, mode="clip") + cold_counts
        return (counts - self.discounts[np.minimum(counts, 3)]) / max(
            self.total, 1
        ) + self.floor


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the packets for each ``shard``, with the n-gram order in ``kind``.

    ``lexicon`` maps each word to its id and, if not stored in ``unigrams``, its count. ``spread`` is the shard fan-out
    of the most frequent words. Hot shards are scored across multiple ``replicas``.
    """

    counts: DataFrame
    lexicon: Lexicon
    spread: Broadcast
    n_shards: int
    unigrams: Broadcast
    discounts: dict[int, np.ndarray]
    n_unknown_types: int
    replicas: dict[int, int]


def train(corpus: DataFrame, text_col: str = "text") -> LanguageModel:
    """Train a trigram model on all texts, tokenizing on ASCII whitespace and preserving case and punctuation.

    The vocabulary contains all words that occur at least twice. Singletons model out-of-vocabulary words: they map to
    one unknown token and share its probability equally. Null and empty texts are ignored; an empty corpus produces a
    uniform distribution.
    """
    spark = corpus.sparkSession
    texts = corpus.select(text_or_empty(text_col).alias("text"))
    word_counts = (
        texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with temporary_table(word_counts, "words") as word_counts:
        agg_exprs = (
            greatest(F.sum("n"), lit(1)),
            count_if(col("n") > 1),
            count_if(col("n") == 1),
        )
        n_words, vocab_size, n_unknown_types = word_counts.agg(*agg_exprs).first()
        n_shards = _choose_shard_count(spark, n_words)
        n_word_shards = _choose_shard_count(spark, vocab_size)
        vocab = _assign_word_ids(word_counts.filter(col("n") > 1), n_word_shards)
    spread = spark.sparkContext.broadcast(
        _compute_shard_fanout(vocab, n_unknown_types, n_words, n_shards)
    )

    encoded_texts = Lexicon(vocab.select("word", "id"), n_word_shards).numbered(texts)
    shard_kwargs = {"spread": spread, "n_shards": n_shards}
    trigrams = encoded_texts.mapInArrow(
        partial(_count_trigrams, **shard_kwargs), PACKET_SCHEMA
    )
    trigrams = materialize_as_parquet(_aggregate_shard_counts(trigrams), "trigrams")
    # Lower orders use continuation counts: the number of distinct words that precede each n-gram.
    bigrams = trigrams.mapInArrow(
        partial(_count_bigram_types, n_shards=n_shards), PACKET_SCHEMA
    )
    with temporary_table(_aggregate_shard_counts(bigrams), "bigrams") as bigrams:
        unigrams = (
            bigrams.mapInArrow(_count_word_types, "id long, n long")
            .groupBy("id")
            .agg(F.sum("n").alias("n"))
        )
        unigrams = materialize_as_parquet(unigrams, "unigrams")
        backoff_bigrams = materialize_as_parquet(
            bigrams.mapInArrow(
                partial(_partition_bigrams, **shard_kwargs), PACKET_SCHEMA
            ),
            "placed-bigrams",
        )
        bigram_discounts = _estimate_discounts(bigrams)

    entries = vocab.drop("n").join(
        unigrams.filter(col("id") >= _HOT_IDS).hint("merge"), "id", "left"
    )
    entries = materialize_as_parquet(
        entries.select("word", "id", zeroifnull("n").alias("cold_count")), "lexicon"
    )
    relative_load = F.floor(col("total") / max(n_words / n_shards, 1))
    return LanguageModel(
        counts=backoff_bigrams.withColumn("kind", lit(BIGRAMS)).union(
            trigrams.select("shard", "packet", lit(TRIGRAMS))
        ),
        lexicon=Lexicon(entries, n_word_shards),
        spread=spread,
        n_shards=n_shards,
        unigrams=spark.sparkContext.broadcast(
            _build_unigrams(unigrams, FIRST_WORD + vocab_size)
        ),
        discounts={BIGRAMS: bigram_discounts, TRIGRAMS: _estimate_discounts(trigrams)},
        n_unknown_types=n_unknown_types,
        replicas=dict(
            trigrams.filter(relative_load > 1).select("shard", relative_load).collect()
        ),
    )


def discounts(count_of_counts: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [0, *count_of_counts]
    if all(n[1:]):
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(_PLAIN_DISCOUNTS)


def _choose_shard_count(spark: SparkSession, n_words: int) -> int:
    return max(math.ceil(n_words / _SHARD_WORDS), get_shuffle_partitions(spark))


def _assign_word_ids(word_counts: DataFrame, n_shards: int) -> DataFrame:
    """Assign ids interleaved across shards, most frequent words first, since small ids pack more compactly."""
    shard = pmod("word", lit(n_shards))
    rank = (
        row_number()
        .over(Window.partitionBy(shard).orderBy(desc("n"), "word"))
        .cast("long")
        - 1
    )
    vocab = materialize_as_parquet(
        word_counts.withColumn("id", FIRST_WORD + rank * n_shards + shard), "vocabulary"
    )
    if not vocab.filter(col("id") >= 1 << ID_BITS).isEmpty():
        raise ValueError(
            f"the vocabulary has more words than ids of {ID_BITS} bits can number"
        )
    return vocab


def _collect_counts_by_id(counts: DataFrame) -> np.ndarray:
    """Collect ``n`` into a dense array indexed by id, with a trailing 0. Only suitable for small ids."""
    ids, n = (
        column.to_numpy() for column in counts.select("id", "n").toArrow().columns
    )
    dense = np.zeros(ids.max(initial=FIRST_WORD) + 2, np.int64)
    dense[ids] = n
    return dense


def _compute_shard_fanout(
    vocab: DataFrame, n_unknown: int, n_words: int, n_shards: int
) -> np.ndarray:
    """Compute fan-outs that cap each word's contexts at about half a shard. Under ``2 * n_shards`` words are split."""
    frequencies = _collect_counts_by_id(
        vocab.filter(col("n") > n_words / (2 * n_shards))
    )
    frequencies[UNKNOWN] = n_unknown
    return np.clip(np.ceil(2 * n_shards * (frequencies / n_words)), 1, n_shards).astype(
        np.int32
    )


def _aggregate_shard_counts(packets: DataFrame) -> DataFrame:
    by_shard = packets.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(
        _sum_shards, f"{PACKET_SCHEMA}, total long, spectrum array<long>"
    )


def _estimate_discounts(shard_counts: DataFrame) -> np.ndarray:
    return discounts(
        list(shard_counts.agg(*(F.sum(col("spectrum")[i]) for i in range(4))).first())
    )


def _compute_counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _build_unigrams(counts: DataFrame, n_ids: int) -> Unigrams:
    count_exprs = (count_if(col("n") == n) for n in range(1, 5))
    total, n_seen, *count_of_counts = counts.agg(
        zeroifnull(F.sum("n")), count("*"), *count_exprs
    ).first()
    unigram_discounts = discounts(count_of_counts)
    backoff_mass = (
        unigram_discounts[1:]
        @ [*count_of_counts[:2], n_seen - sum(count_of_counts[:2])]
        / total
        if total
        else 1.0
    )
    return Unigrams(
        _collect_counts_by_id(counts.filter(col("id") < _HOT_IDS)),
        unigram_discounts,
        total,
        backoff_mass / n_ids,
    )


class NgramLevel:
    """Probabilities and backoff weights for one order. Input must be sorted and include all n-grams of each context."""

    def __init__(
        self, ngrams: NGrams, counts: np.ndarray, discounts: np.ndarray
    ) -> None:
        contexts = ngrams.contexts()
        is_first = arrays.mark_run_starts(contexts)
        starts = np.flatnonzero(is_first)
        context_ids = np.cumsum(is_first) - 1
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        self._gram = IntHashIndex(context_ids << ID_BITS | ngrams.w)
        self._context = IntHashIndex(contexts[starts])
        # Trailing sentinels handle lookup misses: an unseen n-gram contributes 0, an unseen context backs off fully.
        self._own = np.append((counts - ngram_discounts) / totals[context_ids], 0.0)
        self._backoff = np.append(
            np.add.reduceat(ngram_discounts, starts) / totals, 1.0
        )

    def interpolate(self, ngrams: NGrams, lower_order_probs: np.ndarray) -> np.ndarray:
        context_ids = self._context(ngrams.contexts())
        return (
            self._own[self._gram(context_ids << ID_BITS | ngrams.w)]
            + self._backoff[context_ids] * lower_order_probs
        )


def _count_words(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches, "text", SHARDING_BATCH_BYTES):
        word_hashes, counts = np.unique(
            Words(batch["text"]).hashes(), return_counts=True
        )
        yield pa.record_batch({"word": word_hashes.view(np.int64), "n": counts})


def _count_trigrams(batches: Batches, spread: Broadcast, n_shards: int) -> Batches:
    for row in iter_packet_rows(batches):
        (ids,), (_, n_words, n_copies) = ngram_shards.unpack(
            row["packet"]
        ), ngram_shards.unpack(row["roster"])
        ngrams, text_indices = ngram_shards.trigrams(ids, n_words)
        ngrams, counts = ngram_shards.aggregate_ngram_counts(
            ngrams, n_copies[text_indices]
        )
        yield from ngram_shards.build_count_packets(
            ngram_shards.assign_context_shards(ngrams, spread.value, n_shards),
            ngrams,
            counts,
        )


def _sum_shards(batches: Batches) -> Batches:
    for shard, rows in groupby(iter_packet_rows(batches), itemgetter("shard")):
        ngrams, counts = ngram_shards.aggregate_count_packets(
            row["packet"] for row in rows
        )
        row = {"shard": shard, "packet": ngram_shards.pack_ngrams(ngrams, counts)}
        yield pa.RecordBatch.from_pylist(
            [
                row
                | {"total": counts.sum(), "spectrum": _compute_counts_of_counts(counts)}
            ]
        )


def _count_bigram_types(batches: Batches, n_shards: int) -> Batches:
    for row in iter_packet_rows(batches):
        trigrams, _ = ngram_shards.unpack_ngrams(row["packet"])
        ngrams, counts = ngram_shards.aggregate_ngram_counts(
            trigrams.bigrams(), np.ones_like(trigrams.w)
        )
        yield from ngram_shards.build_count_packets(
            ngram_shards.assign_hash_shards(ngrams, n_shards), ngrams, counts
        )


def _count_word_types(batches: Batches) -> Batches:
    for row in iter_packet_rows(batches):
        bigrams, _ = ngram_shards.unpack_ngrams(row["packet"])
        ids, counts = np.unique(bigrams.w, return_counts=True)
        yield pa.record_batch({"id": ids, "n": counts})


def _partition_bigrams(batches: Batches, spread: Broadcast, n_shards: int) -> Batches:
    for row in iter_packet_rows(batches):
        ngrams, counts = ngram_shards.unpack_ngrams(row["packet"])
        indices, shards = ngram_shards.assign_backoff_shards(
            ngrams, spread.value, n_shards
        )
        yield from ngram_shards.build_count_packets(
            shards, ngrams[indices], counts[indices]
        )
