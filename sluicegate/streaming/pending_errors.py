"""Track each lane's pending async error across a stream of log rows using keyed state.

A *marker* is a log row that sets, clears or reports an error. A trigger reports an error if the
preceding marker is an ``async_error``. A late row can fall between the two at any time, so markers
must be retained. A single state per lane would grow unbounded and skew a hot lane into one task,
so there are two kinds of state:

- *Segment* state covers a range of sequence numbers. It stores the markers in that range and any
  error that may be pending before it.
- *Lane* state bridges segments that have no markers. It stores only the first and last marker of
  each run of adjacent segments, and receives only the boundary markers of each segment.

Each state emits its errors paired with the next marker it has seen. At least one state always has
the true next marker and none can emit an earlier one, so the earliest emitted marker is correct.

Spark converts every column to a pandas Series for each group, which costs far more than processing
a few markers. Each group therefore receives just two JSON columns: its state key (``address``) and
a list of markers (``marks``).
"""

import json
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluicegate.operators.errors import get_error_events

SEGMENT_LENGTH = 1024

# (seq, timestamp in microseconds, is_trigger, error message or empty string)
Marker = tuple[int, int, bool, str]

_STATE_DDL = "seq array<long>, micros array<long>, is_trigger array<boolean>, error array<string>"
_CHANGE_COLUMN_TYPES = {
    "lane": "string",
    "error_seq": "long",
    "seq": "long",
    "micros": "long",
    "surfaced_error": "string",
    "is_reported": "boolean",
}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def reported_error_changes(
    log_df: DataFrame, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Emit a row, in update mode, whenever a closer next marker is found for an error in the log.

    The output has ``stream_id``, ``error_seq``, the marker's ``seq`` and ``logged_at``,
    ``surfaced_error`` and ``is_reported``, which is true only if the marker is a trigger. For each
    error, the row with the lowest ``seq`` takes precedence. The result depends on ``seq`` rather
    than arrival order, and duplicate rows have no effect.
    """
    # Cast the lane to string, since pandas converts an integer column containing nulls to float.
    markers_df = get_error_events(log_df).select(
        F.col("stream_id").cast("string").alias("lane"),
        "seq",
        F.unix_micros("logged_at").alias("micros"),
        "is_trigger",
        F.coalesce("error", F.lit("")).alias("error"),
    )
    keyed_df = markers_df.mapInArrow(
        partial(_route_markers, length=segment_length), "address string, marks string"
    )
    changes_df = keyed_df.groupBy("address").applyInPandasWithState(
        lambda key, batches, state: _update_group_state(
            key, batches, state, segment_length
        ),
        ", ".join(map(" ".join, _CHANGE_COLUMN_TYPES.items())),
        _STATE_DDL,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.select(
        F.col("lane").cast(log_df.schema["stream_id"].dataType).alias("stream_id"),
        "error_seq",
        "seq",
        F.timestamp_micros("micros").alias("logged_at"),
        "surfaced_error",
        "is_reported",
    )


def _route_markers(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Route markers to their segment, and each batch's boundary markers to states that need them.

    Each batch yields one row per ``(lane, segment)`` state key. The segment is null for lane state.

    Only errors are forwarded to the next segment. Segment 0, where a log starts, receives the
    errors forwarded from all earlier segments, so it needs lane state only to forward its own.
    """
    to_json = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode
    for batch in batches:
        markers_by_segment, markers_by_key = defaultdict(dict), defaultdict(list)
        for lane, seq, *rest in zip(*batch.to_pydict().values()):
            markers_by_segment[lane, seq // length].setdefault(seq, (seq, *rest))
        for (lane, segment), markers in markers_by_segment.items():
            first = markers[min(markers)]
            last = markers[max(markers)]
            markers_by_key[lane, segment].extend(markers.values())
            *_, error = last
            if error:
                for target_segment in {segment + 1, max(segment + 1, 0)}:
                    markers_by_key[lane, target_segment].append(last)
            if error or segment != 0:
                markers_by_key[lane, None].extend(
                    [first] if first == last else [first, last]
                )
        rows = [
            {"address": to_json(key), "marks": to_json(payload)}
            for key, payload in markers_by_key.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _update_group_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, length: int
) -> Iterator[pd.DataFrame]:
    lane, segment = json.loads(key[0])
    is_lane_state = segment is None
    stored_markers: list[Marker] = list(zip(*state.get)) if state.exists else []
    markers = stored_markers
    for batch in batches:
        new_markers = [
            tuple(marker)
            for payload in batch["marks"]
            for marker in json.loads(payload)
        ]
        if is_lane_state:
            markers = _merge_run_boundaries(markers, new_markers, length)
        else:
            markers = _markers_from_seq(segment * length, markers + new_markers)
    if markers == stored_markers:
        return
    state.update(tuple(map(list, zip(*markers))))
    old_matches = _match_errors_to_markers(stored_markers, is_lane_state)
    new_matches = _match_errors_to_markers(markers, is_lane_state)
    if changes := [(lane, *match) for match in new_matches - old_matches]:
        yield pd.DataFrame(changes, columns=list(_CHANGE_COLUMN_TYPES))


def _markers_from_seq(first_seq: int, markers: list[Marker]) -> list[Marker]:
    """Deduplicate and sort markers, keeping those from ``first_seq`` on and the last one before."""
    sorted_markers = sorted({marker[0]: marker for marker in markers}.values())
    return sorted_markers[max(bisect_left(sorted_markers, (first_seq,)) - 1, 0) :]


def _merge_run_boundaries(
    boundaries: list[Marker], new_markers: list[Marker], length: int
) -> list[Marker]:
    """Merge new markers into runs of adjacent segments. Runs can only grow or merge.

    Returns a flat list of the first and last marker of each run.
    """
    merged: list[Marker] = []
    for first, last in sorted(
        [*zip(boundaries[::2], boundaries[1::2]), *zip(new_markers, new_markers)]
    ):
        if merged and first[0] // length - merged[-1][0] // length <= 1:
            merged[-1] = max(merged[-1], last)
        else:
            merged += [first, last]
    return merged


def _match_errors_to_markers(
    markers: list[Marker], is_lane_state: bool
) -> set[tuple[int, int, int, str, bool]]:
    """Pair each error with the next marker. Lane state only pairs markers across run gaps."""
    adjacent_pairs = (
        zip(markers[1::2], markers[2::2]) if is_lane_state else pairwise(markers)
    )
    return {
        (error_seq, seq, micros, error, is_trigger)
        for (error_seq, *_, error), (seq, micros, is_trigger, _) in adjacent_pairs
        if error
    }
