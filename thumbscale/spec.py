"""Study specifications: the input columns and the bands used for stratification."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal


@dataclass(frozen=True)
class Bands:
    """Contiguous numeric bins, where ``labels[i]`` names the interval from ``edges[i]`` to ``edges[i + 1]``.

    ``closed`` sets which side of each interval is inclusive. Labels should sort in band order.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed: Literal["left", "right"] = "left"

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "bands need at least one label, and one more edge than labels"
            )
        if not all(low < high for low, high in pairwise(self.edges)):
            raise ValueError(f"band edges must increase, got {self.edges}")
        if self.closed not in ("left", "right"):
            raise ValueError(
                f"bands are closed on the 'left' or the 'right', got {self.closed!r}"
            )


# The study's four playtime bands, with their edges in minutes and the alternative right-closed edges in hours.
PLAYTIME_LABELS = ("1_under1h", "2_1to10h", "3_10to100h", "4_over100h")
MINUTE_BANDS = Bands((0, 60, 600, 6000, math.inf), PLAYTIME_LABELS)
HOUR_BANDS = Bands((-1, 1, 10, 100, 1e9), PLAYTIME_LABELS, closed="right")

# The label for a rolled-up dimension in subtotal rows.
ALL = "all"


@dataclass(frozen=True)
class StudySpec:
    """Maps the four study variables to string columns of the input, by name or zero-based index.

    If ``truncate`` is set, the measure is truncated toward zero before validation, so -0.5 is accepted as 0.
    """

    outcome: str | int = "recommended"
    second_exposure: str | int = "store_purchase"
    exposure: str | int = "received_for_free"
    measure: str | int = "playtime_at_review"
    bands: Bands = MINUTE_BANDS
    truncate: bool = False

    @property
    def columns(self) -> tuple[str | int, ...]:
        return self.outcome, self.second_exposure, self.exposure, self.measure

    def for_header(self, header: Sequence[str]) -> StudySpec:
        """Return a copy with columns resolved to names in ``header``. Raise ``ValueError`` if any are missing."""
        return StudySpec(
            *resolve_column_names(header, self.columns), self.bands, self.truncate
        )


def resolve_column_names(
    available: Sequence[str], wanted: Iterable[str | int]
) -> list[str]:
    """Resolve column names or indices to names. Raise ``ValueError`` listing any missing columns."""
    wanted = list(wanted)
    missing = [
        col
        for col in wanted
        if col not in (range(len(available)) if isinstance(col, int) else available)
    ]
    if missing:
        raise ValueError(
            f"the input lacks the columns {missing}; it has {list(available)}"
        )
    return [available[col] if isinstance(col, int) else col for col in wanted]


def counting_spec(
    outcome: str | int, exposure: str | int, minutes: str | int
) -> StudySpec:
    """Build the counting job's spec, which has a single exposure and truncates to whole minutes."""
    return StudySpec(outcome, exposure, exposure, minutes, truncate=True)


# Specs for review tables, CSV exports read by header name, and CSV exports read by position in whole minutes.
TABLE_SPEC = StudySpec()
EXPORT_SPEC = StudySpec(measure="author.playtime_at_review")
POSITIONAL_SPEC = StudySpec(
    outcome=8, second_exposure=13, exposure=14, measure=21, truncate=True
)
