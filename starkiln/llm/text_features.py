"""Stylistic text features that are independent of language and topic."""

import numpy as np
import pyarrow as pa

from starkiln.llm.arrays import TextBatch, sums
from starkiln.llm.shingles import shingle_sets, hash_words

_CHARACTER_CLASSES = {
    "line_ends": "\n",
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>{}[]\\^~=_",
}

FEATURES = [
    "capitals",
    "digits",
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
]


def text_features(batch: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` per text. Character counts are normalised by byte length, and repetitions by word count."""
    texts = TextBatch.of(batch)
    words = texts.words()
    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    n_words = np.diff(words.offsets)

    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_lookup[list(chars.encode())] = class_id
    class_ids = np.frombuffer(
        texts.data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    class_masks = [
        texts.between("A", "Z"),
        texts.between("0", "9"),
        *(class_ids == 1 + i for i in range(len(_CHARACTER_CLASSES))),
    ]

    hashes = hash_words(texts, words)
    repeats_previous = np.append(np.diff(hashes, prepend=hashes[:1]) == 0, False)
    repeats_previous[words.offsets] = False

    def duplicate_shingle_ratio(width: int) -> np.ndarray:
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        return (
            n_shingles - np.diff(shingle_sets(hashes, words.offsets, width)[1])
        ) / np.maximum(n_shingles, 1)

    return np.column_stack(
        [
            *(
                np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets)) / n_bytes
                for mask in class_masks
            ),
            np.log1p(n_words),
            np.log1p(
                sums(words.stops - words.starts, words.offsets) / np.maximum(n_words, 1)
            ),
            sums(repeats_previous[:-1], words.offsets) / np.maximum(n_words, 1),
            duplicate_shingle_ratio(1),
            duplicate_shingle_ratio(3),
        ]
    )
