import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    split_normalized_words,
    generate_text,
)
from thumbscale.llm.decontamination import drop_contaminated, find_contamination
from thumbscale.session import settings


def brute_force_contamination(text, items):
    words = split_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        for ngram in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, bool(item_words)))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(matched_id) for matched_id in item_ids - {None}),
    )


@pytest.mark.parametrize("short_items", [False, True])
def test_matches_brute_force_with_and_without_broadcast(spark, short_items):
    rng = random.Random(4)
    items = [
        (item_id, generate_text(rng, rng.randint(10, 30))) for item_id in range(8, 14)
    ]
    items += [
        (2, items[0][1]),
        (9, generate_text(rng, 12)),
        (None, generate_text(rng, 11)),
        (20, "a " * 12),
        (21, None),
        (22, "?!"),
    ]
    items += [(23, " ".join(rng.choices("pq", k=40)))]
    if short_items:
        items += [
            (30 + length, generate_text(rng, length + 1).split(" ", 1)[1])
            for length in range(1, 10)
        ]
    texts = (
        [item_text for _, item_text in items]
        + EDGE_CASE_TEXTS
        + [" ".join(rng.choices("pq", k=60)) for _ in range(10)]
    )
    for _ in range(60):
        words = (rng.choice(items)[1] or "").split()
        excerpt = rng.choice([" ", ", ", "-\n"]).join(
            words[rng.randrange(3) :][: rng.randint(8, 14)]
        )
        case_variant = rng.choice([excerpt, excerpt.title(), excerpt.upper()])
        texts.append(
            f"{generate_text(rng, rng.randrange(12))} {case_variant} {generate_text(rng, rng.randrange(12))}"
        )

    docs = frame(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1 if short_items else "10m"}
    ):
        rows = collect_sorted_by_id(find_contamination(docs, benchmark))
    assert [(row.n_words, row.hit_words, row.item_ids) for row in rows] == [
        brute_force_contamination(text, items) for text in texts
    ]
    assert all(
        row.n_hit == len(row.hit_words) and row.contaminated == (row.n_hit > 0)
        for row in rows
    )
    assert collect_sorted_by_id(drop_contaminated(docs, benchmark)) == [
        row[:3] for row in rows if not row.contaminated
    ]


def test_empty_benchmark_flags_no_documents(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [
        row.n_hit
        for row in find_contamination(frame(spark, ["some text"]), benchmark).collect()
    ] == [0]
