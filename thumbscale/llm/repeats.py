"""Group a corpus's candidate duplicate passages into buckets that each fit in one task.

A *window* is a sequence of symbols (bytes or words) of the minimum repeat length. Its *anchor* is the minimum hash
of the n-grams it contains, as in winnowing. Equal windows have equal anchors, which gives an exact algorithm:

1. A window whose anchor occurs once in the corpus is unique. This prunes most of the text using hashes alone.
2. Every other anchor is assigned a *bucket* (the ``home`` column) based on one of its locations. Adjacent windows
   tend to share a bucket, so they are shuffled as one *passage*, and a matcher compares the passages in each bucket.
3. A *hot* anchor is a skewed key with too many windows for one task. Its passages are deduplicated and counted
   instead of collected, and the windows of the distinct passages are counted by 128-bit hash. Both counts are
   partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    floor,
    inline,
    lit,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from thumbscale.llm import arrays
from thumbscale.llm.frames import (
    ROW_KEY,
    select_key_and_text,
    row_key,
    text_or_empty,
    get_unique_column_name,
    with_struct_fields,
    left_join_results,
)
from thumbscale.llm.symbols import Bytes, Words, count_windows
from thumbscale.session import materialize_as_parquet

Batches = Iterator[pa.RecordBatch]

# Each bucket corresponds to a segment of one text, this many window lengths long.
_HOME_LENGTHS = 10
# An anchor is hot if the total size of its passages exceeds this many window lengths.
HOT_ANCHOR_LENGTHS = 256

_MARKS_SCHEMA = f"{ROW_KEY} binary, start long, end long"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings that define a repeat and how it is detected.

    ``match`` takes distinct passages and their occurrence counts, and returns a per-symbol mask of the positions
    where a repeated window starts. ``hot_lengths`` only affects how work is distributed, never the result.
    """

    symbols: type[Bytes] | type[Words]
    length: int
    anchor_length: int
    match: Callable[[Bytes | Words, np.ndarray], np.ndarray]
    hot_lengths: int = HOT_ANCHOR_LENGTHS

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                "an anchor must have at least one symbol, and no more than a repeat"
            )


def remove_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig,
    id_col: str,
    text_col: str,
    output_cols: tuple[str, str],
) -> DataFrame:
    """Add columns for each text's symbol count, ``n_removed``, ``removed_spans`` and remaining bytes.

    ``output_cols`` names the symbol count and remaining bytes columns.
    """
    ranges_col = get_unique_column_name(docs, "marks")
    ranges_df = _compute_weighted_ranges(
        select_key_and_text(docs, id_col, text_col), search
    )
    row_ranges_df = ranges_df.groupBy(ROW_KEY).agg(
        collect_set(struct("start", "end", "weight")).alias(ranges_col)
    )
    joined_df = left_join_results(
        docs,
        row_key(id_col, text_col),
        materialize_as_parquet(row_ranges_df, "repeats"),
    )

    def strip_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            yield from (
                _strip_repeated_spans(texts[chunk], ranges[chunk], search, output_cols)
                for chunk in arrays.iter_slices(texts)
            )

    schema = "{} long, n_removed long, removed_spans array<struct<start: long, end: long>>, {} binary".format(
        *output_cols
    )
    return with_struct_fields(
        joined_df, arrow_udf(strip_repeats, schema)(text_or_empty(text_col), ranges_col)
    ).drop(ranges_col)


def _compute_weighted_ranges(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return weighted ranges of window starts. A window is repeated if the weights covering it sum to more than 0."""
    passages_df = materialize_as_parquet(
        _extract_candidate_passages(texts, search), "passages"
    )
    bucketed_df = (
        passages_df.filter(~col("hot")).repartition("home").sortWithinPartitions("home")
    )
    matched_df = bucketed_df.mapInArrow(
        partial(_match_passages_by_bucket, search=search), _MARKS_SCHEMA
    )

    hot_df = passages_df.filter("hot")
    distinct_df = hot_df.groupBy("passage").agg(
        count("*").alias("n"), F.min(struct(ROW_KEY, "start")).alias("first")
    )
    windows_df = distinct_df.select("passage", "n", "first.*").mapInArrow(
        partial(_hash_windows, search=search),
        f"high long, low long, n long, {ROW_KEY} binary, start long",
    )
    # Selecting unique windows avoids a join back to all occurrences: a single-row group retains its own location.
    unique_df = (
        windows_df.groupBy("high", "low")
        .agg(
            F.sum("n").alias("n"),
            F.min(ROW_KEY).alias(ROW_KEY),
            F.min("start").alias("start"),
        )
        .filter(col("n") == 1)
        .select(
            ROW_KEY, "start", (col("start") + 1).alias("end"), lit(-1).alias("weight")
        )
    )
    return (
        matched_df.union(hot_df.select(ROW_KEY, "start", "end"))
        .withColumn("weight", lit(1))
        .union(unique_df)
    )


def _extract_candidate_passages(
    texts: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Extract the text of each run of windows ``[start, end)`` whose anchors are non-unique and share a bucket."""
    seeds_df = texts.mapInArrow(
        partial(_winnow, search=search),
        f"{ROW_KEY} binary, seeds array<struct<anchor: long, start: long, end: long, recurs: boolean>>",
    )
    seeds_df = materialize_as_parquet(seeds_df, "seeds").select(
        ROW_KEY, inline("seeds")
    )

    segment_id = shiftleft(xxhash64(ROW_KEY), 20) + floor(
        col("start") / (_HOME_LENGTHS * search.length)
    ) % (1 << 20)
    anchors_df = seeds_df.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("n"),
        (
            F.sum(col("end") - col("start") + search.length - 1)
            > search.hot_lengths * search.length
        ).alias("hot"),
        F.min(segment_id).alias("home"),
    )
    bucket = when(col("hot"), col("anchor")).otherwise(col("home")).alias("home")
    # Materialize before the join so that Spark can split the skewed partitions of hot anchors.
    shared_anchors_df = materialize_as_parquet(
        anchors_df.filter(col("n") > 1).select("anchor", "hot", bucket), "anchors"
    )

    routes = sort_array(collect_set(struct("start", "end", "home", "hot"))).alias(
        "routes"
    )
    routes_df = materialize_as_parquet(
        seeds_df.drop("recurs")
        .join(shared_anchors_df, "anchor")
        .groupBy(ROW_KEY)
        .agg(routes),
        "routes",
    )
    return texts.join(routes_df, ROW_KEY).mapInArrow(
        partial(_slice_passages, search=search),
        f"{_MARKS_SCHEMA}, home long, hot boolean, passage binary",
    )


def _winnow(batches: Batches, search: RepeatSearchConfig) -> Batches:
    """Yield each text's seeds: runs of windows sharing an anchor, flagged if the anchor ``recurs`` within the run."""
    max_run_length = _HOME_LENGTHS * search.length
    for batch in arrays.split_batches(batches, "text"):
        symbols = search.symbols(batch["text"])
        ngram_hashes = arrays.rolling_hash(symbols.hashes(), search.anchor_length)
        anchors = arrays.rolling_min(
            ngram_hashes, search.length - search.anchor_length + 1
        )

        run_bounds = np.union1d(
            np.flatnonzero(arrays.mark_run_starts(anchors)), symbols.bounds
        )
        text_idx = arrays.find_segment_indices(symbols.bounds, run_bounds[:-1])
        run_ends = np.minimum(
            run_bounds[1:],
            (symbols.bounds[:-1] + count_windows(symbols.bounds, search.length))[
                text_idx
            ],
        )
        n_chunks = np.maximum(-((run_bounds[:-1] - run_ends) // max_run_length), 0)
        starts = (
            np.repeat(run_bounds[:-1], n_chunks)
            + arrays.concat_ranges(0, n_chunks) * max_run_length
        )
        ends = np.minimum(starts + max_run_length, np.repeat(run_ends, n_chunks))

        # If the minimum is unchanged after the anchor slides out of the window, the same hash occurs again.
        recurrences = np.flatnonzero(
            (ngram_hashes[: len(anchors)] == anchors)[:-1]
            & (anchors[1:] == anchors[:-1])
        )
        text_offsets = np.repeat(symbols.bounds[text_idx], n_chunks)
        seeds = arrays.struct_array(
            anchor=anchors[starts].view(np.int64),
            start=starts - text_offsets,
            end=ends - text_offsets,
            recurs=np.searchsorted(recurrences, ends - 1)
            > np.searchsorted(recurrences, starts),
        )
        seeds = arrays.list_array(seeds, np.searchsorted(starts, symbols.bounds))
        yield pa.record_batch({ROW_KEY: batch[ROW_KEY], "seeds": seeds})


def _slice_passages(batches: Batches, search: RepeatSearchConfig) -> Batches:
    for batch in arrays.split_batches(batches, "text"):
        symbols = search.symbols(batch["text"])
        text_idx, (start, end, bucket, is_hot) = _flatten_struct_lists(batch["routes"])
        is_start = (
            arrays.mark_run_starts(text_idx)
            | arrays.mark_run_starts(bucket)
            | arrays.mark_run_starts(is_hot)
            | (start != np.roll(end, 1))
        )
        text_idx = text_idx[is_start]
        start = start[is_start]
        end = end[np.roll(is_start, -1)]
        text_offsets = symbols.bounds[text_idx]
        yield pa.record_batch(
            {
                ROW_KEY: batch[ROW_KEY].take(text_idx),
                "start": start,
                "end": end,
                "home": bucket[is_start],
                "hot": is_hot[is_start],
                "passage": symbols.cut(
                    text_offsets + start, text_offsets + end + search.length - 1
                ),
            }
        )


def _match_passages_by_bucket(batches: Batches, search: RepeatSearchConfig) -> Batches:
    """Yield repeated window ranges per bucket. Batching small buckets is safe because their anchors differ."""
    for batch in arrays.rebatch_groups_by_size(batches, "home", "passage"):
        encoded = batch["passage"].dictionary_encode()
        passage_ids = encoded.indices.to_numpy()
        symbols = search.symbols(encoded.dictionary)
        positions = np.flatnonzero(search.match(symbols, np.bincount(passage_ids)))
        span_bounds, starts, ends = _positions_to_spans(positions, symbols.bounds)
        n_spans = np.diff(span_bounds)[passage_ids]
        row_idx = np.repeat(np.arange(len(batch)), n_spans)
        span_idx = arrays.concat_ranges(span_bounds[passage_ids], n_spans)
        passage_offsets = batch["start"].to_numpy()[row_idx]
        yield pa.record_batch(
            {
                ROW_KEY: batch[ROW_KEY].take(row_idx),
                "start": passage_offsets + starts[span_idx],
                "end": passage_offsets + ends[span_idx],
            }
        )


def _hash_windows(batches: Batches, search: RepeatSearchConfig) -> Batches:
    """Hash windows and pre-aggregate their counts, as a periodic passage has many windows but few distinct ones."""
    for batch in arrays.split_batches(batches, "passage"):
        symbols = search.symbols(batch["passage"])
        hashes, n_windows = symbols.hashes(), count_windows(
            symbols.bounds, search.length
        )
        window_starts, row_idx = arrays.concat_ranges(
            symbols.bounds[:-1], n_windows
        ), np.repeat(np.arange(len(batch)), n_windows)
        high, low = (
            arrays.rolling_hash(values, search.length)[window_starts]
            for values in (hashes, arrays.mix64(hashes))
        )
        order = np.argsort(high)
        group_starts = np.flatnonzero(
            arrays.mark_run_starts(high[order]) | arrays.mark_run_starts(low[order])
        )
        first_idx = order[group_starts]
        yield pa.record_batch(
            {
                "high": high[first_idx].view(np.int64),
                "low": low[first_idx].view(np.int64),
                "n": np.add.reduceat(
                    batch["n"].to_numpy()[row_idx[order]], group_starts
                ),
                ROW_KEY: batch[ROW_KEY].take(row_idx[first_idx]),
                "start": arrays.concat_ranges(batch["start"].to_numpy(), n_windows)[
                    first_idx
                ],
            }
        )


def _strip_repeated_spans(
    texts: pa.Array,
    ranges: pa.Array,
    search: RepeatSearchConfig,
    output_cols: tuple[str, str],
) -> pa.Array:
    symbols = search.symbols(texts)
    n_symbols = symbols.bounds[-1]
    text_idx, (start, end, weight) = _flatten_struct_lists(ranges)
    text_offsets = symbols.bounds[text_idx]
    run_starts, run_ends = arrays.find_true_runs(
        arrays.compute_coverage(
            n_symbols, text_offsets + start, text_offsets + end, weight
        )
        > 0
    )
    is_removed = (
        arrays.compute_coverage(n_symbols, run_starts, run_ends + search.length - 1) > 0
    )
    positions = np.flatnonzero(is_removed)
    span_bounds, starts, ends = _positions_to_spans(positions, symbols.bounds)
    fields = {
        output_cols[0]: np.diff(symbols.bounds),
        "n_removed": np.diff(np.searchsorted(positions, symbols.bounds)),
        "removed_spans": arrays.list_array(
            arrays.struct_array(start=starts, end=ends), span_bounds
        ),
        output_cols[1]: symbols.keep(~is_removed),
    }
    return arrays.struct_array(**fields)


def _positions_to_spans(
    positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted positions into maximal spans per text. Return list offsets and text-relative starts and ends."""
    text_idx = np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(positions, bounds))
    )
    is_start = arrays.mark_run_starts(
        positions - np.arange(len(positions))
    ) | arrays.mark_run_starts(text_idx)
    text_offsets = bounds[text_idx[is_start]]
    starts = positions[is_start]
    ends = positions[np.roll(is_start, -1)] + 1
    return np.searchsorted(starts, bounds), starts - text_offsets, ends - text_offsets


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs, returning each struct's parent row index and one array per field."""
    row_idx = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_idx, [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
