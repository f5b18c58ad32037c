"""Harmonic packing of documents into training sequences.

A piece with length in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a sequence of that class
holds exactly ``k`` pieces (Lee and Lee, 1985). Placing a piece only requires the open sequence of its class, so each
partition is packed in a single streaming pass without shuffling any tokens.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm.arrays import sizes_to_offsets, to_binary_array, to_list_array
from starkiln.llm.tables import DOCUMENTS
from starkiln.llm.tasks import Batches, Columns, map_batches, split_text_batches
from starkiln.llm.tokenizing import TOKENIZER_BATCH_BYTES, Vocabulary
from starkiln.operators.numbering import add_row_numbers_presorted

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_SEQUENCE_SCHEMA = f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>, ids binary"
_OUTPUT_BATCH_TOKENS = 1 << 19


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length])
        return head, Piece(
            self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]
        )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: a zero-based ``sequence_id``, its ``pieces``, and its unpadded ``ids`` as
    little-endian uint32.

    A piece that would leave more than ``max_padding`` of its slot empty is split to fill a slot of the next size class,
    and the remainder is placed the same way. Only the last sequence of each partition can exceed that padding. With
    ``max_padding=1``, only documents longer than the capacity and those in a partition's final sequences are split.

    A null or empty text is encoded as just ``end_id``. Every row is packed, even if its ``doc_id`` is null or
    duplicated. Other columns are ignored, and empty input produces no sequences. Which pieces share a sequence depends
    on the input partitioning.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "The capacity must be positive, and max_padding a share from 0 to 1."
        )

    def tokenize_documents(batches: Batches) -> Iterator[Piece]:
        for batch in split_text_batches(batches, TOKENIZER_BATCH_BYTES):
            ids, offsets = vocabulary.encode(batch["text"], end_id)
            for doc_id, (start, stop) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
            ):
                yield Piece(doc_id, 0, stop - start, ids[start:stop])

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        sequences = harmonic_pack(tokenize_documents(batches), capacity, max_padding)
        while output_batch := list(
            islice(sequences, max(1, _OUTPUT_BATCH_TOKENS // capacity))
        ):
            yield _sequences_to_columns(output_batch)

    packed_df = map_batches(
        docs.select("doc_id", "text"), pack_partition, _SEQUENCE_SCHEMA
    )
    return add_row_numbers_presorted(packed_df, "sequence_id", start=0)


def harmonic_pack(
    documents: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Fill one open sequence per size class, then repack unfinished sequences contiguously to avoid padding."""
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    for remainder in documents:
        while len(remainder.ids):
            piece, remainder = remainder.cut(
                _max_piece_length(len(remainder.ids), capacity, max_padding)
            )
            size_class = capacity // len(piece.ids)
            # Copy the ids so that an open sequence does not keep the whole source batch in memory.
            open_sequences[size_class].append(piece._replace(ids=piece.ids.copy()))
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
    yield from _pack_contiguously(
        (piece for pieces in open_sequences.values() for piece in pieces), capacity
    )


def _max_piece_length(length: int, capacity: int, max_padding: float) -> int:
    """Return the largest length, up to ``length``, at which equal pieces fill a sequence within ``max_padding``."""
    length = min(length, capacity)
    while capacity % length > max_padding * capacity:
        length = capacity // (capacity // length + 1)
    return length


def _pack_contiguously(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    sequence, free_capacity = [], capacity
    for remainder in pieces:
        while len(remainder.ids):
            piece, remainder = remainder.cut(free_capacity)
            sequence.append(piece)
            free_capacity -= len(piece.ids)
            if not free_capacity:
                yield sequence
                sequence, free_capacity = [], capacity
    if sequence:
        yield sequence


def _sequences_to_columns(sequences: list[list[Piece]]) -> Columns:
    doc_ids, starts, doc_tokens, ids = zip(
        *(piece for sequence in sequences for piece in sequence), strict=True
    )
    piece_offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    id_offsets = sizes_to_offsets([len(piece_ids) for piece_ids in ids])
    positions = id_offsets[:-1] - np.repeat(
        id_offsets[piece_offsets[:-1]], np.diff(piece_offsets)
    )
    fields = [
        pa.array(values, pa.int64())
        for values in (doc_ids, starts, np.diff(id_offsets), doc_tokens, positions)
    ]
    pieces = to_list_array(
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_offsets
    )
    return pieces, to_binary_array(
        np.concatenate(ids, dtype="<u4"), id_offsets[piece_offsets]
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the CRC-32 of the piece's packed token ids."""
    piece_ids = F.expr(
        "substring(ids, cast(4 * piece.offset + 1 AS int), cast(4 * piece.length AS int))"
    )
    return sequences.select(
        "sequence_id", "ids", F.explode("pieces").alias("piece")
    ).select(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        F.crc32(piece_ids).alias("ids_crc32"),
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return list_pieces(
        pack(
            DOCUMENTS.read(spark, data_dir),
            Vocabulary.load("word_bpe_49k.json"),
            end_id=1,
        )
    )
