"""NumPy and Arrow helpers for the work inside a task. Rows of unequal length travel as (values, lengths)."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row begins when rows of these lengths lie end to end."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)`, one after the other."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all rows. Each has sizes that add up to `limit` at most, or a single row."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def concat_bytes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the length of each."""
    return np.frombuffer(b"".join(texts), np.uint8), np.fromiter(
        map(len, texts), np.int64, len(texts)
    )


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The number of elements in each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One Arrow list per row."""
    return pa.ListArray.from_arrays(_offsets(lengths), values)


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One Arrow binary per row, which holds the memory of its values."""
    offsets = _offsets(lengths * values.itemsize).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, offsets, pa.py_buffer(np.ascontiguousarray(values))],
    )


def pack_by_shard(
    shards: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """One row for each `shard` that occurs, with its values of every column as a list."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    firsts = run_starts(shards[order])
    sizes = np.diff(firsts, append=len(order))
    lists = {name: list_array(values[order], sizes) for name, values in columns.items()}
    return pa.record_batch({"shard": shards[order[firsts]].astype(np.int32), **lists})


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.int32())
