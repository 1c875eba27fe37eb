"""Word tokenization and n-gram hashing using built-in Spark expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

# Matches a run of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Normalized words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per reference or per array element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def split_on_whitespace(text: Column) -> Column:
    return regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN), 0)


def split_normalized_words(text: Column) -> Column:
    """Split text on non-alphanumeric ASCII characters and lowercase A to Z. Other letters keep their case."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def count_normalized_words(text: Column) -> Column:
    """Count the words that :func:`split_normalized_words` would return, without the cost of lowercasing."""
    # Java uses a lookup table for individually listed characters, which is twice as fast as testing ranges.
    escaped_separators = "".join(f"\\x{ord(char):02x}" for char in _SEPARATORS)
    return regexp_count(text, lit(f"[^{escaped_separators}]+")).cast("long")


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Return the 64-bit hash of each n-gram of ``ngram_size`` words, in order."""

    def compute_hashes(bound_words: Column) -> Column:
        starts = indices(size(bound_words) - (ngram_size - 1))
        return transform(
            starts,
            lambda start: xxhash64(
                *(bound_words[start + offset] for offset in range(ngram_size))
            ),
        )

    return let(words, compute_hashes)
