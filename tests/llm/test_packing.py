import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starkiln.llm.packing import Piece, harmonic_pack, list_pieces, pack, packed_pieces
from starkiln.llm.tables import DOCUMENTS
from tests.llm.corpus import documents, reference_token_ids, make_edge_case_rows


def get_packed_lengths(lengths, capacity, max_padding):
    pieces = (
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in sequence]
        for sequence in harmonic_pack(pieces, capacity, max_padding)
    ]


def test_size_class_packs_fixed_piece_count_per_sequence():
    assert get_packed_lengths([7, 5, 4, 6, 4, 4, 30, 5], 12, 1) == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
        [12],
        [6, 5],
    ]


def test_splits_pieces_to_fill_slots_and_carries_over_remainders():
    assert get_packed_lengths([7, 8, 4, 4, 3], 12, 0) == [[6, 6], [1, 2, 4, 4, 1], [2]]


@pytest.mark.parametrize("max_padding", [0, 0.02, 0.2])
def test_only_last_sequence_may_exceed_max_padding(max_padding):
    lengths = [
        int(random.Random(seed).lognormvariate(6, 1.2)) + 1 for seed in range(3000)
    ]
    sizes = [
        sum(sequence) for sequence in get_packed_lengths(lengths, 2048, max_padding)
    ]
    assert sum(sizes) == sum(lengths)
    assert all(2048 * (1 - max_padding) <= size <= 2048 for size in sizes[:-1])


def test_packs_each_token_of_edge_case_rows_once(spark, word_bpe):
    rows = make_edge_case_rows()
    sequences = pack(documents(spark, rows), word_bpe, end_id=1, capacity=100).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + pos, token)
        for row in sequences
        for piece in row.pieces
        for pos, token in enumerate(
            np.frombuffer(row.ids, "<u4")[piece.offset :][: piece.length].tolist()
        )
    )
    encoded = zip(
        rows, reference_token_ids(word_bpe, [row[1] for row in rows]), strict=True
    )
    assert actual == Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in encoded
        for token in enumerate([*ids, 1])
    )


def test_empty_input_returns_no_sequences(spark, word_bpe):
    assert list_pieces(pack(documents(spark, []), word_bpe, end_id=1)).count() == 0


def test_packs_corpus_without_gaps(spark, small_dir, word_bpe):
    docs = DOCUMENTS.read(spark, small_dir).collect()
    ids_by_doc = {
        row.doc_id: [*token_ids, 1]
        for row, token_ids in zip(
            docs, reference_token_ids(word_bpe, [row.text for row in docs])
        )
    }
    pieces = packed_pieces(spark, small_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)
