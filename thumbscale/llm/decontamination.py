"""Find benchmark passages in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of each sliding window is the minimum hash of its word n-grams. Identical windows have the same
fingerprint, so joining the corpus and benchmark on it finds every shared window. Each candidate match is then extended
to the full window and compared word for word, so hash collisions cannot cause false positives.

Only built-in Spark functions are used. A bounded-size bitmap of benchmark fingerprints filters out nearly all corpus
fingerprints before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from thumbscale.functions.columns import column, evaluate_once
from thumbscale.llm.expressions import (
    count_normalized_words,
    hash_ngrams,
    indices,
    let,
    split_normalized_words,
)
from thumbscale.llm.frames import (
    ROW_KEY,
    select_key_and_text,
    row_key,
    text_or_empty,
    get_unique_column_name,
    left_join_results,
)
from thumbscale.session import MAX_BROADCAST_ROWS, materialize_as_parquet

WINDOW_WORDS = 10
NGRAM_WORDS = 6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    Word comparison ignores ASCII punctuation and the case of A to Z. A window is ``window_size`` consecutive words of
    an item, or the entire item if it is shorter. Adds or replaces the columns ``n_words``, ``hit_words`` (zero-based
    positions of words inside a matched window), ``n_hit`` (the number of such words), ``item_ids`` (the ids of the
    matched items, as sorted strings) and ``contaminated``.

    Null or empty text on either side has no words and never matches. Items with the same id count as one; an item with
    a null id contributes to ``hit_words`` but not to ``item_ids``. Duplicate documents get identical results.
    """
    matches = _find_benchmark_matches(
        select_key_and_text(docs, id_col, text_col), benchmark, window_size, ngram_size
    )
    matches_by_row = matches.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "length")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    matched_positions = flatten(
        transform(
            "spans", lambda span: sequence(span.start, span.start + span.length - 1)
        )
    )
    results = matches_by_row.select(
        ROW_KEY,
        sort_array(array_distinct(matched_positions)).alias("hit_words"),
        "item_ids",
    )
    docs_with_counts = docs.withColumn(
        "n_words", count_normalized_words(text_or_empty(text_col))
    )
    hit_words = coalesce("hit_words", array())
    return left_join_results(
        docs_with_counts, row_key(id_col, text_col), results
    ).withColumns(
        {
            "hit_words": hit_words,
            "item_ids": coalesce("item_ids", array()),
            "n_hit": size(hit_words).cast("long"),
            "contaminated": size(hit_words) > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag and return the rest unchanged."""
    key_col = get_unique_column_name(docs, "key")
    contaminated_keys = _find_benchmark_matches(
        select_key_and_text(docs, id_col, text_col), benchmark, window_size, ngram_size
    ).select(col(ROW_KEY).alias(key_col))
    # Materialize the keys so Spark knows their size and can avoid shuffling the corpus when few documents match.
    contaminated_keys = materialize_as_parquet(
        contaminated_keys.distinct(), "contaminated"
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _find_benchmark_matches(
    texts: DataFrame, benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return the row key, start and length in words, and item id for every occurrence of a benchmark window."""
    if not 1 <= ngram_size <= window_size:
        raise ValueError("gram must be at least 1 and at most window")
    windows = materialize_as_parquet(
        _build_benchmark_windows(benchmark, window_size, ngram_size),
        "benchmark-windows",
    )
    # Safe to collect: there is at most one scheme for full windows and one per n-gram size.
    schemes = sorted(
        map(tuple, windows.select("gram", "width").distinct().collect())
    ) or [(ngram_size, 1)]
    margin = window_size - 1

    bitmap = windows.groupBy(_bitmap_row().alias("bitmap_row")).agg(
        bit_or(_bitmap_bit()).alias("bits")
    )
    is_bit_set = (_bitmap_row() == col("bitmap_row")) & (
        col("bits").bitwiseAND(_bitmap_bit()) != 0
    )
    context_start = greatest(col("position") - margin, lit(0))
    candidates = (
        _compute_fingerprints(texts, schemes)
        .join(broadcast(bitmap), is_bit_set, "left_semi")
        .select(
            ROW_KEY,
            "fingerprint",
            "position",
            F.slice("words", context_start + 1, margin + window_size).alias("context"),
        )
    )

    # Join fan-out is bounded: a fingerprint has only a few possible offsets in a window, however many items share it.
    aligned_candidates = candidates.join(
        windows.select("fingerprint", "offset", "length").distinct(), "fingerprint"
    )
    start = col("position") - col("offset")
    passage = when(
        start >= 0,
        array_join(F.slice("context", start - context_start + 1, col("length")), " "),
    )
    candidate_passages = aligned_candidates.select(
        ROW_KEY, start.alias("start"), "length", passage.alias("passage")
    )
    return candidate_passages.join(
        windows.select("passage", "length", "item_id"), ["passage", "length"]
    ).drop("passage")


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return every window of every item with its fingerprint, the minimum of its first ``width`` n-gram hashes.

    A short item may not contain the minimum hash of any document window, so it is matched on its first n-gram.
    """

    def build_passages(words: Column) -> Column:
        num_windows = when(
            size(words) > 0, greatest(size(words) - window_size + 1, lit(1))
        )
        passages = transform(
            indices(num_windows),
            lambda start: array_join(F.slice(words, start + 1, window_size), " "),
        )
        return array_distinct(passages)

    passages = benchmark.select(
        column("item_id").cast("string").alias("item_id"),
        explode(
            let(split_normalized_words(text_or_empty("text")), build_passages)
        ).alias("passage"),
    )
    words = split("passage", " ")
    width = when(size(words) == window_size, window_size - ngram_size + 1).otherwise(1)
    hashes = when(size(words) < ngram_size, array(xxhash64(words))).otherwise(
        hash_ngrams(words, ngram_size)
    )
    hashed = passages.select(
        "*", evaluate_once(F.slice(hashes, 1, width)).alias("hashes")
    )
    return hashed.select(
        "item_id",
        "passage",
        size(words).alias("length"),
        least(size(words), lit(ngram_size)).alias("gram"),
        width.alias("width"),
        array_min("hashes").alias("fingerprint"),
        (array_position("hashes", array_min("hashes")) - 1).cast("int").alias("offset"),
    )


def _compute_fingerprints(
    texts: DataFrame, schemes: list[tuple[int, int]]
) -> DataFrame:
    """For each ``(ngram_size, width)`` scheme, keep the minimum of every ``width`` consecutive hashes, with all ties."""
    tokenized = texts.select(
        ROW_KEY, evaluate_once(split_normalized_words(col("text"))).alias("words")
    )
    # A narrower window selects every hash that a wider one does, so only the minimum width is needed.
    min_widths = dict(sorted(schemes, reverse=True))
    hashes_by_scheme = [
        struct(
            lit(width).alias("width"),
            hash_ngrams(col("words"), ngram_size).alias("hashes"),
        )
        for ngram_size, width in min_widths.items()
    ]
    hashed = tokenized.select("*", inline(array(*hashes_by_scheme)))
    ngrams = hashed.select("*", posexplode("hashes").alias("position", "fingerprint"))

    width = max(min_widths.values())
    current_hash = col("fingerprint")
    neighbor_not_smaller = {
        offset: get("hashes", col("position") + offset) >= current_hash
        for offset in range(1 - width, width)
    }
    is_window_min = [
        reduce(
            and_,
            (neighbor_not_smaller[offset] for offset in range(start, start + width)),
        )
        for start in range(1 - width, 1)
    ]
    return ngrams.filter(reduce(or_, is_window_min, col("width") == 1))


def _bitmap_row() -> Column:
    return pmod(shiftright("fingerprint", 6), lit(MAX_BROADCAST_ROWS))


def _bitmap_bit() -> Column:
    return expr("shiftleft(1L, int(fingerprint & 63))")
