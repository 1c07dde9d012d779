"""Ragged arrays: variable-length sequences in one flat array for vectorized NumPy operations."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the key and slice of each run of consecutive equal keys."""
    bounds = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        yield int(keys[start]), slice(start, end)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose sequence ``i`` is ``values[offsets[i] : offsets[i + 1]]``.

    Offsets start at zero.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype=np.int32) -> "Ragged":
        """Build a ragged array by copying Python sequences."""
        offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
        return cls(np.fromiter(chain.from_iterable(lists), dtype, offsets[-1]), offsets)

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        """Return a view of an Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_strings(cls, strings: pa.Array) -> "Ragged":
        """Return a view of the strings' UTF-8 bytes, treating null strings as empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, bounds, data = strings.buffers()
        bounds = np.frombuffer(bounds, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @classmethod
    def concatenated(cls, parts: Iterable["Ragged"]) -> "Ragged":
        """Concatenate ragged arrays in order."""
        parts = list(parts) or [cls.from_lists([])]
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @classmethod
    def interleaved(
        cls, is_first: np.ndarray, first: "Ragged", second: "Ragged"
    ) -> "Ragged":
        """Interleave sequences from ``first`` where ``is_first`` is true, else from ``second``."""
        rows = (
            np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first))
            - 1
        )
        return cls.concatenated([first, second]).take(rows)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select sequences by row index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of sequences."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Merge adjacent sequences ``group_offsets[i] : group_offsets[i + 1]`` into row ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def each_ending_in(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each sequence."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each sequence as an Arrow binary array."""
        buffers = (
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
