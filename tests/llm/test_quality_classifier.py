import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array_join, col, sequence

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    split_on_whitespace,
)
from thumbscale.llm import kneser_ney
from thumbscale.llm.kneser_ney import train
from thumbscale.llm.ngram_shards import (
    ID_MASK,
    NGrams,
    pack_ngrams,
    aggregate_count_packets,
)
from thumbscale.llm.perplexity import with_perplexity
from thumbscale.llm.quality_classifier import (
    classify_by_perplexity,
    select_trusted_documents,
)
from thumbscale.sources.tables import load

UNKNOWN = "<unknown word>"
BOUNDARY = "<end of text>"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following its recursive definition."""

    def __init__(self, texts):
        frequencies = Counter(
            word for text in texts for word in split_on_whitespace(text)
        )
        self.known = {word for word, n in frequencies.items() if n > 1}
        self.n_unknown = len(frequencies) - len(self.known)
        self.counts = {
            3: Counter(ngram for text in texts for ngram in self.trigrams(text))
        }
        for order in (2, 1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
        self.discounts = {}
        self.totals = Counter()
        self.spare = Counter()
        for order, counts in self.counts.items():
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[order][min(count, 3)]

    def trigrams(self, text):
        words = [
            word if word in self.known else UNKNOWN
            for word in split_on_whitespace(text)
        ]
        padded = [BOUNDARY, BOUNDARY, *words, BOUNDARY]
        return [tuple(padded[i : i + 3]) for i in range(len(words) + bool(words))]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted + self.spare[ngram[:-1]] * lower_order_prob) / self.totals[
            ngram[:-1]
        ]

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        log_probs = [
            math.log(
                self.probability(ngram) / (self.n_unknown + 1) ** (ngram[-1] == UNKNOWN)
            )
            for ngram in ngrams
        ]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


def generate_zipf_texts(seed, n_texts):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(3000)]
    weights = [1 / (rank + 1) for rank in range(3000)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 200)))
        for _ in range(n_texts)
    ]


def test_sharded_perplexities_match_reference_model(spark):
    train_texts = generate_zipf_texts(1, 300) + [None, ""]
    texts = generate_zipf_texts(2, 20) * 2 + train_texts[:5] + EDGE_CASE_TEXTS
    reference = ReferenceKneserNeyModel(train_texts)
    assert sum(
        reference.probability(("w0", "w1", w))
        for w in [*reference.known, UNKNOWN, BOUNDARY]
    ) == pytest.approx(1)

    model = train(frame(spark, train_texts))
    actual = [
        row.perplexity
        for row in collect_sorted_by_id(
            with_perplexity(frame(spark, texts), model, passes=1)
        )
    ]
    assert actual == [
        value and pytest.approx(value, rel=1e-4)
        for value in map(reference.perplexity, texts)
    ]
    replicated_df = with_perplexity(
        frame(spark, texts), replace(model, replicas={0: 3, 2: 2}), passes=2
    )
    assert [row.perplexity for row in collect_sorted_by_id(replicated_df)] == actual


def test_vocabulary_over_one_million_words_has_no_count_collisions(spark):
    n_texts, length = 1001, 1000
    numbers = sequence(
        col("id") % n_texts * length, col("id") % n_texts * length + length - 1
    )
    model = train(
        spark.range(2 * n_texts).select(
            array_join(numbers.cast("array<string>"), " ").alias("text")
        )
    )

    seen_ranges = [
        range(start, start + length)
        for start in range(0, n_texts * length, 100 * length)
    ]
    texts = [" ".join(map(str, words)) for words in [*seen_ranges, range(-length, 0)]]
    *seen_scores, unseen_score = (
        row.perplexity
        for row in collect_sorted_by_id(with_perplexity(frame(spark, texts), model, 1))
    )
    assert (
        len(set(seen_scores)) == 1
        and seen_scores[0] < 2
        and unseen_score > n_texts * length
    )
    assert (
        model.n_unknown_types == 0 and model.lexicon.entries.count() == n_texts * length
    )


def test_trigrams_with_large_ids_do_not_collide():
    ids = np.random.default_rng(1).choice(
        [0, 2, 2**21, 2**21 + 2, 2**31, ID_MASK], (3, 1000)
    )
    ngrams, counts = aggregate_count_packets(
        [pack_ngrams(NGrams(*ids), np.ones(1000, np.int64))]
    )
    assert dict(zip(zip(ngrams.u, ngrams.v, ngrams.w), counts)) == Counter(zip(*ids))


def test_perplexities_match_reference_model_with_few_hot_ids(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_HOT_IDS", 10)
    train_texts = generate_zipf_texts(1, 300) + generate_zipf_texts(1, 5)
    texts = generate_zipf_texts(2, 20) + generate_zipf_texts(1, 8) + EDGE_CASE_TEXTS
    expected = map(ReferenceKneserNeyModel(train_texts).perplexity, texts)
    rows = collect_sorted_by_id(
        with_perplexity(
            frame(spark, texts), train(frame(spark, train_texts).coalesce(1)), passes=1
        )
    )
    assert [row.perplexity for row in rows] == [
        value and pytest.approx(value, rel=1e-4) for value in expected
    ]


def test_threshold_is_per_language_and_keeps_ties(spark):
    model = train(frame(spark, generate_zipf_texts(1, 50)))
    rows = (
        [(text, lang) for lang in ("en", None) for text in generate_zipf_texts(3, 10)]
        + [("qq zz", "xx")] * 4
        + [("", "yy")]
    )
    results = classify_by_perplexity(
        spark.createDataFrame(rows, "text string, lang string"), model, 0.7, 1
    ).collect()
    assert Counter(row.lang for row in results if row.kept) == {
        "en": 7,
        None: 7,
        "xx": 4,
    }
    assert all(
        row.kept == (row.perplexity <= row.max_perplexity)
        for row in results
        if row.text
    )
    assert len(results) == len(rows)


def test_keeps_high_quality_and_drops_most_low_quality_holdout_documents(spark, tables):
    docs = load(spark, tables, "documents")
    labels = load(spark, tables, "labels")
    model = train(select_trusted_documents(docs, labels.filter("doc_id % 2 = 0")))
    holdout_df = classify_by_perplexity(docs, model, passes=1).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = (
        holdout_df.select("quality", "kept")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.5
