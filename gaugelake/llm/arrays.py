"""NumPy views of Arrow batches, for vectorised processing of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(
        cls, column: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """Read each value of a binary column as a row of ``dtype``. Nulls are not supported."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(raw.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.bounds[indices], lengths)], lengths
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return sums

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column containing the bytes of each row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        raw = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    indices = np.repeat(starts - (ends - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs of consecutive rows that are equal in every column."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches to about ``target_bytes`` of ``column`` each. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        bounds = find_run_bounds((np.cumsum(lengths) - lengths) // target_bytes)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Batches:
    """Rebatch like ``rebatch_by_size``, but keep groups intact. Rows must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_size(batches, column, target_bytes):
        last_group_start = find_run_bounds(column_to_numpy(batch, key))[-2]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def column_to_numpy(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def select_and_append_columns(
    batch: pa.RecordBatch, column_names: Iterable[str], **new_columns
) -> pa.RecordBatch:
    """Select ``column_names`` from a batch and append ``new_columns``."""
    return pa.record_batch({name: batch[name] for name in column_names} | new_columns)
