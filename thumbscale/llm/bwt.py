"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and derives longest common prefix (LCP) lengths from the refinement, as in
Egidi and Manzini (2017). Their algorithms advance one symbol per pass; this one doubles the depth on each pass.

Every string ends in the sentinel ``END``, which sorts before all other symbols and never matches, even another ``END``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from thumbscale.llm.arrays import lengths_to_offsets, mark_run_starts

END = 0


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of concatenated strings."""
    suffix_array = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    rows = np.arange(len(symbols))
    is_block_start = mark_run_starts(symbols[suffix_array]) | (
        symbols[suffix_array] == END
    )
    depth = 1
    # Apply prefix doubling only to the rows that are still tied.
    while len(rows):
        rank[suffix_array[rows]] = np.maximum.accumulate(rows * is_block_start)
        rows = rows[~(is_block_start & np.roll(is_block_start, -1))]
        tied_suffixes = suffix_array[rows]
        sort_keys = rank[tied_suffixes] << 32 | rank[tied_suffixes + depth]
        order = np.argsort(sort_keys)
        suffix_array[rows], is_block_start, depth = (
            tied_suffixes[order],
            mark_run_starts(sort_keys[order]),
            2 * depth,
        )
    return symbols[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs so that their suffixes are sorted by the first ``depth`` symbols.

    Rows are numbered consecutively across all BWTs. Returns the row indices in merged order and the LCP length of each
    row with the next, capped at ``depth``. The original strings are not needed.

    A *block* is a run of rows that are still tied. Each pass splits a block by the blocks that its suffixes fall in
    after skipping the prefix compared so far. Rows from the same BWT keep their relative order, so a pass only has to
    merge one sorted run per BWT, which is how NumPy's stable sort handles such input.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    # Invert each BWT's last-to-first (LF) mapping to get the row of the suffix that is one symbol shorter.
    successor = np.concatenate(
        [np.argsort(bwt, kind="stable") + offsets[i] for i, bwt in enumerate(bwts)]
    )
    first_symbols = np.concatenate(bwts)[successor]
    interleave = np.argsort(first_symbols, kind="stable")
    is_block_start = mark_run_starts(first_symbols[interleave]) | (
        first_symbols[interleave] == END
    )

    passes = []
    while 1 << len(passes) <= depth and not is_block_start.all():
        block_ids = np.empty(len(successor), np.int32)
        block_ids[interleave] = np.cumsum(is_block_start, dtype=np.int32)
        passes.append((block_ids, successor))
        sort_keys = block_ids.astype(np.int64) << 32 | block_ids[successor]
        interleave = np.argsort(sort_keys, kind="stable")
        is_block_start = mark_run_starts(sort_keys[interleave])
        successor = successor[successor]
    return interleave, np.minimum(_compute_lcp(interleave, passes), depth)


def _compute_lcp(
    interleave: np.ndarray, passes: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the LCP length of adjacent rows by binary lifting.

    Rows in the same block of pass k share 2**k symbols, which are counted and skipped from the last pass to the first.
    """
    left_rows = interleave[:-1].copy()
    right_rows = interleave[1:].copy()
    lcp = np.zeros(len(left_rows), np.int64)
    for k, (block_ids, successor) in reversed(list(enumerate(passes))):
        matches = np.flatnonzero(block_ids[left_rows] == block_ids[right_rows])
        lcp[matches] += 1 << k
        left_rows[matches], right_rows[matches] = (
            successor[left_rows[matches]],
            successor[right_rows[matches]],
        )
    return lcp
