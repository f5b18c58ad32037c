"""A minimal perfect hash function, built level by level (Limasset et al., 2017).

Each level is a bit array. A key that hashes to a bit without a collision sets it; colliding keys move to the next
level. A key's slot is the rank of its bit, i.e. the number of set bits before it. This takes under four bits per key
and 1.65 probes on average.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO, Self

import numpy as np

from starkiln.errors import BadDataError
from starkiln.llm.arrays import mix, sizes_to_offsets

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys, each a row of two unsigned 64-bit hashes, onto the slots from 0 to n - 1."""

    level_bits: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        levels: list[np.ndarray] = []
        while len(keys) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise BadDataError("A perfect hash needs distinct keys.")
            n_bits = (_BITS_PER_KEY * len(keys) // 64 + 1) * 64
            bit_indices = _bit_index(keys, len(levels), n_bits)
            levels.append(np.bincount(bit_indices, minlength=n_bits) == 1)
            keys = keys[~levels[-1][bit_indices]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels], "<i8"), words)

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        level_bits = np.frombuffer(
            stream.read(8 * int.from_bytes(stream.read(8), "little")), "<i8"
        )
        return cls(
            level_bits, np.frombuffer(stream.read(int(level_bits.sum()) // 8), "<u8")
        )

    def to_bytes(self) -> bytes:
        return (
            len(self.level_bits).to_bytes(8, "little")
            + self.level_bits.tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. A key outside the build set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self.level_bits.tolist()):
            word, bit_offset = np.divmod(
                level_offset + _bit_index(keys[pending], level, n_bits), 64
            )
            mask = np.uint64(1) << bit_offset.astype(np.uint64)
            found = (self.words[word] & mask) != 0
            slots[pending[found]] = (
                self._set_before[word] + np.bitwise_count(self.words[word] & (mask - 1))
            )[found]
            pending = pending[~found]
            level_offset = level_offset + n_bits
            if not len(pending):
                break
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))


def _bit_index(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix(keys[:, 0] + mix(keys[:, 1] + level)) % n_bits).astype(np.int64)
