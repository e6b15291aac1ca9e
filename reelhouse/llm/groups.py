"""Whole groups of sorted rows from a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal ``keys`` (never null) in rows that arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is not None and last != tuple(c[0] for c in columns)
        last = tuple(c[-1] for c in columns)
        begin = 0
        for at in [*np.flatnonzero(new), batch.num_rows]:
            if at > begin:
                held.append(batch.slice(begin, at - begin))
            if at < batch.num_rows and held:
                yield joined(held)
                held = []
            begin = at
    if held:
        yield joined(held)


def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One batch of the rows of several."""
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
