"""Sorted runs of rows inside a task, for groups that may be large."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs of rows equal in ``keys`` (integer columns), with each run's start and the end.

    The input must be sorted by ``keys``. Only the last, still open run is
    held back from one batch to the next.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        changed = np.zeros(max(len(table) - 1, 0), bool)
        for key in keys:
            values = table.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1]) if len(table) else np.zeros(1, np.int64)
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts
        held = table.slice(starts[-1])
    if held is not None and len(held):
        yield held, np.array([0, len(held)])
