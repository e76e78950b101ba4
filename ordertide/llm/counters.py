"""Counts of numbers that travel between tasks in blocks, at about a third of the size of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Columns of packed counts.
PACKED = "part int, keys binary, counts binary"
#: Counts in one row, and those held at most before they are added up.
_ROW, _HELD = 1024, 1 << 21


def pack_counts(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of at most ``_ROW`` keys (sorted, 64 bits) and their counts; ``part`` rises with the keys and tells where they meet."""
    starts = np.union1d(np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1))), np.arange(0, len(part), _ROW))
    ends = np.append(starts, len(part))

    def blocks(values: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)])

    columns = [pa.array(part[starts].astype(np.int32)), blocks(keys), blocks(counts.astype(np.uint32))]
    return pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts"])


def _add_up(blocks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(c) for c in zip(*blocks))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts, first)


def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of each part, sorted, and the sums of their counts, from packed rows sorted by part."""
    current, held = -1, []
    for batch in batches:
        part = batch.column("part").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for first, last in zip(edges, edges[1:]):
            if first == last:
                continue
            if part[first] != current and held:
                yield _add_up(held)
                held = []
            current = part[first]
            rows = batch.slice(first, last - first)
            keys, counts = (b"".join(rows.column(c).to_pylist()) for c in ("keys", "counts"))
            held.append((np.frombuffer(keys, dtype=np.uint64), np.frombuffer(counts, dtype=np.uint32).astype(np.int64)))
            if len(held) > 1 and sum(len(k) for k, _ in held[1:]) > max(_HELD, len(held[0][0])):
                held = [_add_up(held)]
    if held:
        yield _add_up(held)
