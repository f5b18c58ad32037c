"""Word shingling for batches of texts, using 64-bit hashes."""

from itertools import pairwise

import numpy as np

from starkiln.llm.arrays import (
    TextBatch,
    WordBoundaries,
    mix,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    sums,
)

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: TextBatch, words: WordBoundaries) -> np.ndarray:
    """Hash all words in one vectorised pass over 8-byte chunks."""
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.data), "<u8", padded, strides=(1,))
    n_chunks = (words.stops - words.starts + 7) >> 3
    starts = concat_ranges(words.starts, n_chunks, step=8)
    bytes_left = np.repeat(words.stops, n_chunks) - starts
    chunks = uint64_view[starts] & _LOW_BYTES[np.minimum(bytes_left, 8)]
    return sums(
        mix(mix(chunks) + bytes_left.view(np.uint64)),
        sizes_to_offsets(n_chunks),
        np.uint64,
    )


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated ``width``-word shingle hashes, as values and offsets.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    n_words = np.diff(offsets)
    # Zero-pad after each text so that windows never cross into the next one.
    padded = np.zeros(len(hashes) + width * len(offsets), np.uint64)
    padded[np.arange(len(hashes)) + width * parent_indices(offsets)] = hashes
    windows = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        windows *= _ODD_MULTIPLIER
        windows += padded[position : position - width]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix(
        windows[concat_ranges(offsets[:-1] + width * np.arange(len(counts)), counts)]
    ).view(np.int64)

    shingle_offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(shingle_offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[shingle_offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(
        sums(is_first[:-1], shingle_offsets)
    )
