"""NumPy views of Arrow batches for vectorized text processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, array: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
    ) -> RaggedArray:
        """View the bytes of a string or binary array as ``dtype`` values. The array must not contain nulls."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, running_total(lengths))

    @classmethod
    def of_lists(
        cls, rows: Sequence[Sequence[int]], dtype: np.dtype | str
    ) -> RaggedArray:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype),
            np.fromiter(map(len, rows), np.int64),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.of(self._large_binary().take(indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        dropped = np.flatnonzero(~mask)
        return RaggedArray(
            self.values[mask], self.bounds - np.searchsorted(dropped, self.bounds)
        )

    def joined(self, group_bounds: np.ndarray) -> RaggedArray:
        """Concatenate rows ``group_bounds[i]:group_bounds[i + 1]`` into row ``i``."""
        return RaggedArray(self.values, self.bounds[group_bounds])

    def cut(self, chunk_size: int) -> RaggedArray:
        """Split each row into chunks of ``chunk_size``; the last may be shorter. An empty row yields one chunk."""
        n_chunks = np.maximum(1, -(-self.lengths // chunk_size))
        starts = (
            np.repeat(self.bounds[:-1], n_chunks)
            + positions_within_rows(n_chunks) * chunk_size
        )
        return RaggedArray(self.values, np.append(starts, len(self.values)))

    def ending_in(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each row."""
        return RaggedArray(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )

    def to_binary(self) -> pa.Array:
        return self._large_binary().cast(pa.binary())

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def _large_binary(self) -> pa.Array:
        buffers = [
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values).view(np.uint8),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


def running_total(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``0 .. length - 1`` for each length."""
    bounds = running_total(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def chunk_row_ranges(bounds: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield half-open row ranges that hold at most ``max_values`` values. A longer row gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded eight-byte window at each offset from 0 through ``len(data)`` as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span. The hash depends only on the span's content."""
    n_blocks = (lengths + 7) >> 3
    byte_offsets = positions_within_rows(n_blocks) << 3
    excess_bits = (
        np.maximum(8 + byte_offsets - np.repeat(lengths, n_blocks), 0) << 3
    ).view(np.uint64)
    blocks = (
        uint64_windows(data)[np.repeat(starts, n_blocks) + byte_offsets] << excess_bits
    )
    block_hashes = mix64(blocks + mix64(byte_offsets.view(np.uint64) + np.uint64(1)))
    return mix64(
        np.add.reduceat(block_hashes, running_total(n_blocks)[:-1])
        + lengths.astype(np.uint64)
    )
