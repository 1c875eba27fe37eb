"""Represent a batch of texts as a flat sequence of bytes or words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from thumbscale.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    mix64,
    get_offsets,
    concat_ranges,
)


class Bytes:
    """The UTF-8 bytes of non-null texts. ``bounds`` holds the text offsets in bytes."""

    def __init__(self, texts: pa.Array) -> None:
        offsets = get_offsets(texts)
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.bounds = offsets - offsets[0]

    def hashes(self) -> np.ndarray:
        return mix64(np.arange(256)).take(self.data)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes in each ``[start, end)`` range."""
        return binary_array(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def keep(self, mask: np.ndarray) -> pa.Array:
        """Filter each text to the bytes selected by ``mask``."""
        return binary_array(self.data[mask], lengths_to_offsets(mask)[self.bounds])


class Words:
    """The words of non-null texts, split on ASCII whitespace. ``bounds`` holds the text offsets in words."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False) -> None:
        self._bytes = raw = Bytes(texts)
        if lower_ascii:
            raw.data = raw.data | (
                (raw.data >= ord("A")) & (raw.data <= ord("Z"))
            ).view(np.uint8) * np.uint8(32)
        in_word = (raw.data != ord(" ")) & (
            (raw.data < ord("\t")) | (raw.data > ord("\r"))
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[raw.bounds] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, raw.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        lengths = self._ends - self._starts
        n_blocks = (lengths + 7) // 8
        block_offsets = concat_ranges(0, n_blocks) * 8
        bytes_remaining = (np.repeat(lengths, n_blocks) - block_offsets).astype(
            np.uint64
        )
        padded = np.concatenate([self._bytes.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        blocks = (
            uint64_view[np.repeat(self._starts, n_blocks) + block_offsets]
            << (8 - np.minimum(bytes_remaining, 8)) * 8
        )
        return np.add.reduceat(
            mix64(mix64(blocks) + bytes_remaining * GOLDEN_RATIO_64),
            lengths_to_offsets(n_blocks)[:-1],
        )

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. IDs are collision-free but only comparable within this batch."""
        return (
            self._bytes.cut(self._starts, self._ends)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each ``[start, end)`` word range, including whitespace between words."""
        return self._bytes.cut(self._starts[starts], self._ends[ends - 1])

    def keep(self, mask: np.ndarray) -> pa.Array:
        """Filter each text to the words selected by ``mask``, joined by single spaces."""
        word_bounds = lengths_to_offsets(mask)[self.bounds]
        needs_separator = np.ones(word_bounds[-1], bool)
        needs_separator[word_bounds[word_bounds > 0] - 1] = False
        lengths = (self._ends - self._starts)[mask] + needs_separator
        byte_bounds = lengths_to_offsets(lengths)
        data = self._bytes.data[concat_ranges(self._starts[mask], lengths)]
        data[byte_bounds[1:][needs_separator] - 1] = ord(" ")
        return binary_array(data, byte_bounds[word_bounds])


def count_windows(bounds: np.ndarray, width: int) -> np.ndarray:
    """Count the sliding windows of ``width`` symbols in each text."""
    return np.maximum(np.diff(bounds) - width + 1, 0)
