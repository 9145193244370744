"""Small helpers for Arrow batches inside tasks: bounded slices, whole groups, gathered ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded(batches: Iterator[pa.RecordBatch], column: str, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that ``column`` holds about ``limit`` bytes in each; one longer value stands alone."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64)
        start = 0
        while start < len(lengths):
            ends = np.cumsum(lengths[start:]) + size
            take = int(np.searchsorted(ends, limit, side="right"))
            if take == 0 and not held:
                take = 1
            if take:
                held.append(batch.slice(start, take))
                size = int(ends[take - 1])
                start += take
            if start < len(lengths):
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    return held[0] if len(held) == 1 else pa.concat_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 50_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup batches sorted by ``keys`` so that no group is cut.

    Yields (batch, group number of each row).  Memory holds ``rows`` rows and
    one more group, so groups must be bounded (see ``blocks``).
    """
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        joined = _joined(held)
        number = _group_numbers(joined, keys)
        last = int(np.searchsorted(number, number[-1]))
        if last:
            yield joined.slice(0, last), number[:last]
        held, size = [joined.slice(last)], joined.num_rows - last
    if held and size:
        joined = _joined(held)
        yield joined, _group_numbers(joined, keys)


def _group_numbers(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    new = np.zeros(batch.num_rows, dtype=bool)
    for key in keys:
        values = batch[key].to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def take_ranges(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[starts[i] : starts[i] + lengths[i]]`` for all i, one after the other."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def spread(lengths: np.ndarray) -> np.ndarray:
    """Offsets 0, l0, l0+l1, ... of consecutive ranges."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
