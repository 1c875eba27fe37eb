"""Compute word shingle sets, MinHash signatures and LSH buckets for batches of texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from thumbscale.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    mix64,
    concat_ranges,
    rolling_hash,
)
from thumbscale.llm.symbols import Words

_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets:
    """Distinct ``size``-word shingles per text, as sorted 64-bit hashes. Shorter non-empty texts yield one shingle."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = Words(texts, lower_ascii=True)
        n_words = np.diff(words.bounds)
        padded_offsets = lengths_to_offsets(np.maximum(n_words, size))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
        n_shingles = np.maximum(n_words - size + 1, n_words > 0)
        shingles = mix64(
            rolling_hash(padded_hashes, size)[
                concat_ranges(padded_offsets[:-1], n_shingles)
            ]
        )
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = mark_run_starts(shingles)
        distinct_mask[offsets[:-1][n_shingles > 0]] = True
        self.shingles = shingles[distinct_mask]
        self.bounds = lengths_to_offsets(distinct_mask)[offsets]
        self.sizes = np.diff(self.bounds)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.shingles[start:end] for start, end in pairwise(self.bounds.tolist())
        )

    def digests(self) -> list[bytes]:
        return [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in self]

    def signatures(self, probe_orders: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each shingle set.

        Uses one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017). Each
        shingle is hashed once and assigned to a bin, which keeps its minimum hash. An empty bin copies the first
        non-empty bin in its row of ``probe_orders``. The probability that two signatures match in a given bin equals
        the Jaccard similarity of their sets.
        """
        n_bins = len(probe_orders)
        min_hashes = np.full((len(self.sizes), n_bins), _EMPTY_BIN, np.uint64)
        flat_idx = np.repeat(np.arange(len(self.sizes)) * n_bins, self.sizes) + (
            self.shingles % n_bins
        ).astype(np.int64)
        np.minimum.at(min_hashes.ravel(), flat_idx, self.shingles)

        densified = min_hashes.copy()
        text_idx, empty_bin_idx = np.nonzero(
            (min_hashes == _EMPTY_BIN) & (self.sizes > 0)[:, None]
        )
        for probe_bins in probe_orders.T:
            if not len(text_idx):
                break
            densified[text_idx, empty_bin_idx] = probed_hashes = min_hashes[
                text_idx, probe_bins[empty_bin_idx]
            ]
            text_idx = text_idx[probed_hashes == _EMPTY_BIN]
            empty_bin_idx = empty_bin_idx[probed_hashes == _EMPTY_BIN]
        return densified


def generate_probe_orders(n_bins: int) -> np.ndarray:
    """Return an independent pseudo-random permutation of all bin indices for each bin."""
    return np.argsort(mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins), axis=1)


def compute_lsh_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket ID."""
    buckets = mix64(np.arange(n_bands))
    for band_row in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        buckets = mix64(buckets + band_row)
    return buckets.view(np.int64)
