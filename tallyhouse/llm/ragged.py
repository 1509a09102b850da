"""Ragged arrays: variable-length rows stored as flat arrays, for vectorized processing of text batches."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build rows from an Arrow list array. Nulls become empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def of_ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> Self:
        """Build rows where row i holds `lengths[i]` consecutive integers starting at `starts[i]`."""
        offsets = prefix_sums(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every element in that row."""
        return np.repeat(row_values, self.lengths)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self.offsets) - 1))

    def take(self, row_indices: np.ndarray) -> Self:
        indices = RaggedArray.of_ranges(
            self.offsets[row_indices], self.lengths[row_indices]
        )
        return indices.holding(self.values[indices.values])

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def merged(self, group_offsets: np.ndarray) -> Self:
        """Concatenate adjacent rows: output row i combines rows `group_offsets[i]:group_offsets[i + 1]`."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def as_sets(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = change_mask(values)
        is_first_occurrence[self.offsets[:-1][self.lengths > 0]] = True
        return self.holding(values).where(is_first_occurrence)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `counts`, followed by the total."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def change_mask(values: np.ndarray, distance: int = 1) -> np.ndarray:
    """Flag values that differ from the one `distance` positions earlier. The first `distance` entries are True."""
    mask = np.ones(len(values), bool)
    mask[distance:] = values[distance:] != values[:-distance]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of `data`, zero-padding past the end."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a uint64 hash over all bytes of each span."""
    chunks = RaggedArray.of_ranges(0, lengths // 8 + 1)
    content = read_uint64_windows(data)[chunks.spread(starts) + 8 * chunks.values]
    last_chunk = chunks.offsets[1:] - 1
    end_marker = (1 << 8 * (lengths & 7)).astype(np.uint64)
    content[last_chunk] = content[last_chunk] & (end_marker - 1) | end_marker
    return np.add.reduceat(
        mix64(content + chunks.values.view(np.uint64) * GOLDEN_RATIO_64),
        chunks.offsets[:-1],
    )
