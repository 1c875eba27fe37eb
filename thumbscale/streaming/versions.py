"""Track each review's current version in keyed state, so a batch's cost depends only on the reviews it affects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, timestamp_diff, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thumbscale.operators.cleaning import KEPT, validate

# Each version is encoded as a row of five integers, which sort by review id and then by precedence.
_COLUMNS = ["review_id", "updated", "event_id", "app_id", "cell"]
_REVIEW, _UPDATED, _EVENT, _GAME, _CELL = range(len(_COLUMNS))
_INVALID_CELL = -1

# Reviews whose ids differ only in this many low-order bits share a state key, which reduces calls into Python.
_BUCKET_BITS = 10


def compute_cell_deltas(events: DataFrame) -> DataFrame:
    """Emit each valid version's game, channel and outcome, weighted 1 when it becomes current and -1 when replaced."""
    epoch_micros = timestamp_diff(
        "microsecond", lit("1970-01-01").cast("timestamp_ntz"), col("updated_at")
    )
    cell = when(
        col("status") == KEPT, 2 * col("received_for_free").cast("long") + col("rec")
    )
    encoded_columns = {
        "updated": coalesce(epoch_micros, lit(-(2**63))),
        "cell": cell.otherwise(_INVALID_CELL),
    }
    versions = validate(events).withColumns(encoded_columns)
    # Deduplicate map-side before the shuffle, so a review with millions of edits does not overload a single task.
    deduplicated = versions.select(*_COLUMNS).mapInArrow(
        _get_latest_per_batch, ", ".join(f"{name} long" for name in _COLUMNS)
    )
    return (
        deduplicated.withColumn("entry", shiftright("review_id", _BUCKET_BITS))
        .groupBy("entry")
        .applyInPandasWithState(
            _update_version_state,
            "app_id long, received_for_free boolean, rec long, weight long",
            "versions binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _get_latest_versions(versions: np.ndarray) -> np.ndarray:
    sorted_versions = versions[np.lexsort(versions.T[[_EVENT, _UPDATED, _REVIEW]])]
    return sorted_versions[
        np.append(sorted_versions[1:, _REVIEW] != sorted_versions[:-1, _REVIEW], True)
    ]


def _get_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch(
            list(_get_latest_versions(np.column_stack(batch.columns)).T), _COLUMNS
        )


def _update_version_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = current = np.frombuffer(
        state.get[0] if state.exists else b"", np.int64
    ).reshape(-1, len(_COLUMNS))
    for batch in batches:
        current = _get_latest_versions(
            np.vstack([current, batch[_COLUMNS].to_numpy(np.int64)])
        )
    state.update((current.tobytes(),))

    added, replaced = (
        left[
            (left[:, _CELL] != _INVALID_CELL)
            & ~np.isin(left[:, _EVENT], right[:, _EVENT])
        ]
        for left, right in ((current, previous), (previous, current))
    )
    deltas = np.vstack([added, replaced])
    weight = np.repeat([1, -1], [len(added), len(replaced)])
    is_free, rec = np.divmod(deltas[:, _CELL], 2)
    yield pd.DataFrame(
        {
            "app_id": deltas[:, _GAME],
            "received_for_free": is_free == 1,
            "rec": rec,
            "weight": weight,
        }
    )
