import json
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from starkiln.errors import MissingInputError
from starkiln.llm import tokenizing
from starkiln.llm.arrays import TextBatch
from starkiln.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    split_words,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00\x85  　​̸́;.,!=<|>'17×İßΣéñ漢😀",
    *(
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "re",
        "The",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "endoftext",
    ),
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def encode_to_lists(vocabulary, texts, end_id=None):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name)
    code_point_texts = [
        f"a{chr(code_point)}.{chr(code_point)}  {chr(code_point)}\n\nb"
        for code_point in range(0x900)
    ]
    texts = (
        make_edge_case_texts(20_000)
        + code_point_texts
        + [row[1] for row in make_edge_case_rows()]
    )
    assert encode_to_lists(vocabulary, texts) == reference_token_ids(vocabulary, texts)
    assert encode_to_lists(vocabulary, []) == []
    assert encode_to_lists(vocabulary, [None, ""], end_id=1) == [[1], [1]]


def test_word_cache_eviction_preserves_token_ids(word_bpe, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    texts = [generate_text(seed % 4, 70) for seed in range(12)]
    assert [
        encode_to_lists(word_bpe, [text])[0] for text in texts
    ] == reference_token_ids(word_bpe, texts)


def test_context_dependent_tokenizer_encodes_whole_texts(byte_bpe):
    config = json.loads(byte_bpe.definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    prefixed_bpe = Vocabulary("tokenizers", json.dumps(config).encode())
    assert encode_to_lists(
        prefixed_bpe, make_edge_case_texts(300)
    ) == reference_token_ids(prefixed_bpe, make_edge_case_texts(300))
    assert prefixed_bpe.version() != byte_bpe.version()


def test_loads_sentencepiece_model():
    vocabulary = Vocabulary.load("piece_bpe_32k.model")
    texts = make_edge_case_texts(300)
    assert encode_to_lists(vocabulary, texts) == SentencePieceProcessor(
        model_proto=vocabulary.definition
    ).encode(texts)
    assert vocabulary.largest_id() == 31_999


def test_missing_tokenizer_error_includes_file_name(tmp_path):
    with pytest.raises(MissingInputError, match="none.json"):
        Vocabulary.load("none.json", str(tmp_path))


def test_words_split_on_ascii_whitespace_and_text_boundaries():
    texts = ["skipped", *make_edge_case_texts(500), None]
    batch = TextBatch.of(pa.array(texts)[1:])
    starts, stops, offsets = batch.words()
    words = [
        batch.data[start:stop].tobytes().decode()
        for start, stop in zip(starts, stops, strict=True)
    ]
    assert [words[first:last] for first, last in pairwise(offsets)] == [
        split_words(text) for text in texts[1:]
    ]
