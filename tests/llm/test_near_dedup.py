import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    apply_random_edits,
    frame,
    lower_ascii,
    generate_text,
    split_on_whitespace,
)
from thumbscale.llm import minhash
from thumbscale.llm.components import connected_components
from thumbscale.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from thumbscale.session import settings


def shingles(text, size):
    words = split_on_whitespace(lower_ascii(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4), SimilarityConfig(5, tile_shingles=8000)]
)
def test_matches_brute_force_pairwise_comparison(spark, similarity):
    rng = random.Random(similarity.shingle_words)
    original = generate_text(rng, 110)
    chain = [generate_text(rng, 90)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # Most pairs of edited copies fall just above or below the threshold, where star comparisons alone miss edges.
    texts = (
        [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)]
        + chain
        + EDGE_CASE_TEXTS * 2
    )
    texts += ["One Two", "one\ttwo", "one two three", "É", "é"]
    texts += [generate_text(rng, 60)] * 30 + [generate_text(rng, 50) for _ in range(9)]
    # Pages built from the same template share LSH buckets but only match their own near-duplicates.
    template = generate_text(rng, 100)
    pages = [f"{template} {generate_text(rng, rng.randint(12, 30))}" for _ in range(40)]
    texts += pages + [apply_random_edits(rng, page, 3) for page in pages[:20]]
    rng.shuffle(texts)

    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    rows = collect_sorted_by_id(find_near_duplicates(frame(spark, texts), similarity))
    assert [row.n_shingles for row in rows] == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    assert [row.component_id for row in rows] == brute_force_components(
        len(shingle_sets), edges
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_keeps_one_row_per_component_and_threshold_is_inclusive(spark):
    rows = [
        (3, "a b c d e f g h"),
        (7, "a b c d e f g h i"),
        (None, "A B C D E F G H"),
        (5, "x"),
        (5, "x"),
        (5, "y"),
    ]
    rows += [
        (None, "z"),
        (8, "k l m n o p q"),
        (9, "k l m n o p q r"),
        (10, None),
        (11, None),
    ]
    deduped_rows = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert sorted(map(tuple, deduped_rows), key=str) == sorted(
        [rows[0], *rows[4:]], key=str
    )


@pytest.mark.parametrize("n_words", [12, 600])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    rng, errors = random.Random(n_words), []
    for _ in range(60):
        pair = [
            text := generate_text(rng, n_words),
            apply_random_edits(rng, text, 1 + n_words // 40),
        ]
        signature_a, signature_b = minhash.ShingleSets(pa.array(pair), 4).signatures(
            minhash.generate_probe_orders(160)
        )
        a, b = (shingles(doc, 4) for doc in pair)
        errors.append(np.mean(signature_a == signature_b) - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def test_connected_components_of_path_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(299, i) for i in range(200, 299)]
    edges += [tuple(rng.sample(range(50, 200), 2)) for _ in range(70)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
    expected_roots = brute_force_components(300, edges)
    assert roots == {node: expected_roots[node] for edge in edges for node in edge}
