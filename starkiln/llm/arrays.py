"""NumPy utilities for ragged arrays and batched word splitting.

A ragged array is stored as flattened values plus offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``sizes[i]`` values starting at ``starts[i]``, spaced by ``step``."""
    offsets = sizes_to_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(), sizes_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array containing the bytes of each row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class WordBoundaries(NamedTuple):
    """Start and end byte positions of each word in a batch, with offsets that group the words by text."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class TextBatch(NamedTuple):
    """A batch of texts stored as a ragged array of UTF-8 bytes. Nulls are treated as empty strings."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a boolean mask of the bytes in the given inclusive ASCII range."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def ascii_lower(self) -> Self:
        return self._replace(data=self.data | (self.between("A", "Z") * np.uint8(0x20)))

    def words(self) -> WordBoundaries:
        """Find word boundaries by splitting on ASCII whitespace (space, and tab through carriage return)."""
        in_word = ~(self.between("\t", "\r") | (self.data == ord(" ")))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return WordBoundaries(
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )
