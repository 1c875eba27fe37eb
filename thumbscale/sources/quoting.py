"""Vectorized CSV quote-state tracking over Arrow arrays.

A quote opens a quoted field only as the field's first character. Within it, a doubled quote is an escaped quote and
an unpaired quote ends the quoting; the field then continues to the next comma. Any other quote, as in
``27" monitor``, is a literal character.

Only odd-length runs of quotes therefore affect the state. A run at the start of a field toggles it, and any other
run resets it to outside quotes. This avoids a per-character loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _CARRIAGE_RETURN = b'",\r'


class QuoteRuns:
    """Index of quote runs in consecutive lines or records. ``data`` holds their bytes, delimited by ``offsets``."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

        self._quotes = np.flatnonzero(self.data == _QUOTE)
        starts_text = (
            self.offsets[np.searchsorted(self.offsets, self._quotes)] == self._quotes
        )
        run_starts = np.flatnonzero(
            starts_text | (np.diff(self._quotes, prepend=-2) != 1)
        )
        self._starts, self._lengths = self._quotes[run_starts], np.diff(
            run_starts, append=len(self._quotes)
        )
        self._starts_field = starts_text[run_starts] | (
            self.data[self._starts - 1] == _COMMA
        )

    def inside_at(
        self, positions: np.ndarray, starts_inside: bool = False
    ) -> np.ndarray:
        """Return whether a quoted field is open just before each position. Positions must not split a quote run."""
        is_odd = self._lengths % 2 == 1
        toggles = np.cumsum(
            np.concatenate([[starts_inside], is_odd & self._starts_field])
        )
        toggles_before_reset = np.maximum.accumulate(
            toggles * np.concatenate([[False], is_odd & ~self._starts_field])
        )
        return ((toggles - toggles_before_reset) % 2 == 1)[
            np.searchsorted(self._starts, positions)
        ]

    def text_ends(self) -> np.ndarray:
        """Return each string's end offset, excluding the carriage return of a CRLF line ending."""
        ends = self.offsets[1:].copy()
        non_empty = np.diff(self.offsets) > 0
        ends[non_empty] -= self.data[ends[non_empty] - 1] == _CARRIAGE_RETURN
        return ends

    def not_empty(self) -> np.ndarray:
        return self.text_ends() > self.offsets[:-1]
