"""Encode full texts into token ids that exactly match the output of ``tokenizers`` or ``sentencepiece``."""

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starkiln.errors import MissingInputError
from starkiln.llm.arrays import TextBatch, from_list_array, to_binary_array

# Tokenizing uses little memory per input byte, and larger batches contain more duplicate words.
TOKENIZER_BATCH_BYTES = 4 << 20

Encoder = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]

_REMEMBERED_WORDS = 1 << 20
_LIBRARY_CALL_BYTES = 1 << 16

# Pipeline steps that never let a token cross a word boundary, so words can be encoded independently.
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_SPACE]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_LEVEL_PRETOKENIZERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so that all tasks use the same version."""

    library: str
    definition: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a ``.json`` or ``.model`` file by absolute path or from ``folder``, which defaults to TOKENIZER_DIR."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        )
        if not path.is_file():
            raise MissingInputError(
                f"There is no tokenizer at {path}. Give its folder or set TOKENIZER_DIR."
            )
        return cls(
            "sentencepiece" if path.suffix == ".model" else "tokenizers",
            path.read_bytes(),
        )

    def version(self) -> str:
        """Return a digest of the tokenizer file and the name and version of its library."""
        library_version = f"{self.library} {metadata.version(self.library)} "
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    def largest_id(self) -> int:
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.definition).vocab_size() - 1
        return max(Tokenizer.from_buffer(self.definition).get_vocab().values())

    def ignores_spacing(self) -> bool:
        """Return whether every run of whitespace is known to produce the same tokens as a single space."""
        if self.library == "sentencepiece":
            return False
        config = json.loads(self.definition)
        return _supports_word_level_encoding(
            config
        ) and _COLLAPSE_SPACE in _stage_steps(config["normalizer"])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``end_id`` to each text if given. Null text counts as empty.

        No other special tokens, padding or truncation are applied. A special token string in a text maps to its id.
        """
        ids, offsets = _get_encoder(self)(TextBatch.of(texts))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return this Python worker's encoder, cached across tasks. It is single-threaded because a task has one core."""
    if vocabulary.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=vocabulary.definition)
        return _FullTextEncoder(lambda texts: processor.encode(texts, num_threads=1))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _FullTextEncoder(
        lambda texts: (
            e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )
    )
    config = json.loads(vocabulary.definition)
    return (
        _CachedWordEncoder(
            encoder, [token["content"] for token in config["added_tokens"]]
        )
        if _supports_word_level_encoding(config)
        else encoder
    )


class _FullTextEncoder:
    """Encodes texts in small batches, since the library's results use about 100 bytes per token."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        return from_list_array(self.lists(texts))

    def lists(self, texts: TextBatch) -> pa.ListArray:
        data = texts.data.tobytes()
        strings = [
            data[start:stop].decode(errors="replace")
            for start, stop in pairwise(texts.offsets.tolist())
        ]
        chunk_starts = np.flatnonzero(
            np.diff(texts.offsets[:-1] // _LIBRARY_CALL_BYTES, prepend=-1)
        )
        list_type = pa.list_(pa.uint32())
        chunks = [
            pa.array(list(self._encode(strings[start:stop])), list_type)
            for start, stop in pairwise([*chunk_starts, len(strings)])
        ]
        return pa.chunked_array(chunks, list_type).combine_chunks()


class _CachedWordEncoder:
    """Splits texts at guaranteed token boundaries and calls the tokenizer only for uncached words."""

    def __init__(self, encoder: _FullTextEncoder, special_tokens: list[str]):
        self._whole = encoder
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)
        self._ends_letter, self._ends_visible = _character_end_tables()
        self._inside_special = np.zeros((256, 256), bool)
        for token in special_tokens:
            for byte_pair in pairwise(token.encode()):
                self._inside_special[byte_pair] = True

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        boundaries = self._cuts(texts)
        words = to_binary_array(texts.data, boundaries).dictionary_encode()
        ids, word_offsets = from_list_array(
            self._recall(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, texts.offsets)]

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Find split offsets between a letter and an ASCII non-letter, or a visible character and a space or newline."""
        candidates = np.flatnonzero(
            (texts.data < 0x80) & ~texts.between("a", "z") & ~texts.between("A", "Z")
        )
        padded = np.concatenate([np.zeros(2, np.uint8), texts.data])
        next_byte = texts.data[candidates]
        prev_byte = padded[1:][candidates]
        prev_pair = (padded[candidates].astype(np.uint16) << 8) | prev_byte
        is_whitespace = (next_byte == ord(" ")) | (next_byte == ord("\n"))
        can_split = self._ends_letter[prev_pair] | (
            is_whitespace & self._ends_visible[prev_pair]
        )
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[candidates] = (
            can_split & ~self._inside_special[prev_byte, next_byte]
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return token ids for distinct words. On cache overflow, evict the least frequently used down to 75% capacity."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        cached_words = pa.concat_arrays([self._words, new_words])
        cached_ids = pa.concat_arrays(
            [self._ids, self._whole.lists(TextBatch.of(new_words))]
        )
        use_counts = np.concatenate([self._uses, np.zeros(len(new_words), np.int32)])
        use_counts[cache_indices] += 1
        ids = cached_ids.take(cache_indices)
        if len(cached_words) > _REMEMBERED_WORDS:
            top_indices = np.argsort(use_counts, kind="stable")[
                -(_REMEMBERED_WORDS * 3 // 4) :
            ]
            cached_words = cached_words.take(top_indices)
            cached_ids = cached_ids.take(top_indices)
            use_counts = use_counts[top_indices]
        self._words, self._ids, self._uses = cached_words, cached_ids, use_counts
        return ids


def _character_end_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for whether a byte pair ends a letter and whether it ends a visible character.

    Three- and four-byte UTF-8 characters count as neither, so text is never split after them.
    """
    ends_letter, ends_visible = np.zeros((2, 256, 256), bool)
    for character in map(chr, range(0x800)):
        byte_pair = (
            tuple(character.encode())
            if character >= "\x80"
            else (slice(None), ord(character))
        )
        ends_letter[byte_pair] = (
            character + unicodedata.normalize("NFC", character).lower()
        ).isalpha()
        ends_visible[byte_pair] = character.isprintable() and not character.isspace()
    return ends_letter.ravel(), ends_visible.ravel()


def _supports_word_level_encoding(config: dict) -> bool:
    model = config["model"]
    context_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in _stage_steps(config["normalizer"])
        )
        and _stage_steps(config["pre_tokenizer"]) in _WORD_LEVEL_PRETOKENIZERS
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in context_options
        )
    )


def _stage_steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )
