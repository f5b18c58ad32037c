from itertools import pairwise, product

import numpy as np
import pytest

from starkiln.llm.arrays import sizes_to_offsets
from starkiln.llm.language_id import (
    document_languages,
    predict_languages,
    filter_by_language_score,
    train,
)
from starkiln.llm.tables import DOCUMENTS
from starkiln.llm.viterbi import viterbi_decode
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

# Synthetic languages: two with overlapping Latin alphabets and one with a Cyrillic alphabet.
LETTERS = {"aa": "abcdefghi", "bb": "ghilmnoéü", "cc": "абвгдежзи"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, letters), lang)
        for lang, letters in LETTERS.items()
        for seed in range(30)
    ]
    rows += [(1, "12 34", "digits"), (2, None, "aa"), (3, "abc", None)]
    return train(documents(spark, rows), docs_per_language=20)


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(rng.integers(0, 7, 150))
    scores = rng.integers(-5, 1, (3, offsets[-1])).astype(np.float32)
    spans = viterbi_decode(scores, offsets, penalty=2.0)
    labels = np.repeat(spans.labels, spans.stops - spans.starts)

    def score_path(path, start):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[label, pos] for pos, label in enumerate(path, start))
            - 2 * switches
        )

    for start, stop in pairwise(offsets):
        paths = product(range(3), repeat=stop - start)
        assert score_path(labels[start:stop], start) == max(
            score_path(path, start) for path in paths
        )


def test_spans_split_on_sentences_and_scripts_but_not_loanwords(spark, model):
    loanword_text = (
        f"{generate_text('x', 20, 'lmnoéü')} abcdef {generate_text('y', 20, 'lmnoéü')}"
    )
    segments = [
        ("bb", loanword_text),
        ("aa", generate_text("z", 12, "abcdef").upper()),
        ("cc", "жаба"),
        ("aa", generate_text("w", 8, "abcdef")),
    ]
    text = "😀 " + " 42\n".join(segment for _, segment in segments)
    prediction = (
        predict_languages(documents(spark, [(1, "éé"), (2, text)], partitions=1), model)
        .filter("doc_id = 2")
        .first()
    )
    assert [
        (span.lang, text[span.start : span.stop]) for span in prediction.spans
    ] == segments
    assert prediction.lang_pred == "bb"
    assert prediction.score == pytest.approx(
        sum(map(str.isalpha, loanword_text)) / sum(map(str.isalpha, text)), abs=0.01
    )


def test_predict_languages_handles_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    rows = make_edge_case_rows() + [(20, "12 + 34 …"), (21, "漢字 かな")]
    predictions = predict_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, row.text or "")))
            == (row.spans == [])
        )
        assert (
            0 <= row.score <= (0 if row.lang_pred == "und" or row.doc_id == 21 else 1)
        )


def test_filter_drops_null_unknown_language_and_evenly_mixed_texts(spark, model):
    latin_text = generate_text("a", 50, LETTERS["aa"])
    cyrillic_text = generate_text("b", 50, LETTERS["cc"])
    docs = documents(
        spark,
        [
            (1, latin_text),
            (2, f"{latin_text} {cyrillic_text}"),
            (3, None),
            (4, "漢字"),
            (5, f"{cyrillic_text} abc"),
        ],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 5]


def test_handles_empty_training_set_and_empty_input(spark, model):
    assert (
        predict_languages(documents(spark, [(1, "abc")]), train(documents(spark, [])))
        .first()
        .lang_pred
        == "und"
    )
    assert predict_languages(documents(spark, []), model).count() == 0
    assert (
        predict_languages(documents(spark, [(1, None)]), model).first().lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    held_out_df = (
        document_languages(spark, data_dir)
        .join(DOCUMENTS.read(spark, data_dir), "doc_id")
        .filter("held_out")
    )
    row_count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 200 < row_count < 300
    assert accuracy > 0.98
