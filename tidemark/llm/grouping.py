"""Read sorted Arrow batches group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group, a group at a time; the first ``keys`` columns are its key, long and never null.

    Rows come sorted by the key; a group may span batches.
    """
    pending: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
        if pending and (key[0] != last).any():
            yield pa.Table.from_batches(pending)
            pending = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            pending.append(batch.slice(a, b - a))
            if b < len(key):
                yield pa.Table.from_batches(pending)
                pending = []
        last = key[-1]
    if pending:
        yield pa.Table.from_batches(pending)
