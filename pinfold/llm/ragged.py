"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorised batch processing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunk_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` total values. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class Ragged:
    """A ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split flat values into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build a ragged array from numeric Arrow lists."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a zero-copy view of the UTF-8 bytes of non-null Arrow strings."""
        texts = texts.cast(pa.large_string())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, texts.offset * 8
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged array of code points from non-null Arrow strings."""
        strings = texts.to_pylist()
        values = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        return cls.of_lengths(values, np.fromiter(map(len, strings), np.int64))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each ``per_row`` entry once for every value in its row."""
        return np.repeat(per_row, self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Return the first ``lengths[i]`` values of each row ``i``."""
        return Ragged.of_lengths(
            self.values[concat_ranges(self.starts, lengths)], lengths
        )

    def reduce(self, operation: np.ufunc, fill_value: int = 0) -> np.ndarray:
        """Reduce each row to one value, using ``fill_value`` for empty rows."""
        is_nonempty = self.lengths > 0
        reduced = operation.reduceat(self.values, self.starts[is_nonempty])
        result = np.full((len(self), *reduced.shape[1:]), fill_value, reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, stop in zip(self.starts.tolist(), self.offsets[1:].tolist()):
            values[start:stop].sort()
        is_run_start = np.zeros(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.starts] = True
        return self.holding(values).where(is_run_start[:-1])

    def to_lists(self) -> pa.ListArray:
        """Convert rows of 64-bit integers to Arrow lists of signed longs for Spark."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array without copying."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to Arrow strings."""
        return self.to_binary().view(pa.large_string())
