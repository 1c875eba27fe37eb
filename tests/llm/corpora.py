"""Small synthetic corpora and simple word tokenizers shared by the brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tests import builders

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "É é ß İ \xa0 \u2028 \x00 \U0001f600 字",
    "a " * 300,
    "ab" * 400,
]


def frame(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    return builders.frame(spark, rows, "doc_id long, text string, lang string")


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words interleaved with English stop words."""
    syllables = "ka lo mi ré su ta ven dor pil an".split()
    stop_words = ["the", "of", "and"]
    words = (
        "".join(rng.choices(syllables, k=3)) if i % 3 else rng.choice(stop_words)
        for i in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"x{rng.random():.6f}"], [words[index], "too"]]
        )
    return " ".join(words)


def make_corpus_with_duplicates(seed: int, n_passage_words: int) -> list[str | None]:
    """Build exact and near duplicates, excerpts of one passage in random text, and periodic and unrelated texts."""
    rng = random.Random(seed)
    original = generate_text(rng, 6 * n_passage_words)
    passage = generate_text(rng, 2 * n_passage_words).split()
    texts = [
        original,
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(8)),
    ]
    for _ in range(25):
        start = rng.randrange(n_passage_words)
        excerpt = passage[start : start + n_passage_words + rng.randint(-4, 6)]
        separator = rng.choice([" ", "\n", " \t"])
        texts.append(
            separator.join(
                [
                    generate_text(rng, rng.randrange(50)),
                    *excerpt,
                    generate_text(rng, rng.randrange(50)),
                ]
            )
        )
    line = generate_text(rng, n_passage_words + 5)
    texts += [
        f"{line}\n{generate_text(rng, 9)}\n{line}",
        "x y z " * 900,
        *(generate_text(rng, 80) for _ in range(5)),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(20)]
    return texts + EDGE_CASE_TEXTS


def mark_repeated_windows(
    sequences: Sequence[Sequence], window_size: int
) -> list[list[bool]]:
    """Flag each element covered by a sliding window that occurs at least twice across all sequences."""
    windows = [
        [tuple(seq[i : i + window_size]) for i in range(len(seq) - window_size + 1)]
        for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    covered = [[False] * len(seq) for seq in sequences]
    for flags, seq_windows in zip(covered, windows, strict=True):
        for start, window in enumerate(seq_windows):
            if counts[window] > 1:
                flags[start : start + window_size] = [True] * window_size
    return covered


def find_true_runs(flags: Sequence[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]
