import numpy as np
import pyarrow as pa
import pytest

from starkiln.llm.quality_classifier import (
    describe,
    non_negative_gradient,
    quality_scores,
    train,
)
from starkiln.llm.tables import LABELS
from starkiln.llm.text_features import FEATURES, text_features
from starkiln.sources.scratch import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def make_web_text(seed):
    """Generate synthetic text, deliberately corrupted for three out of every ten seeds."""
    text = generate_text(seed, 30 + seed % 170)
    corrupted = [
        text.upper(),
        text.replace(" ", "$$ "),
        " ".join(text.split()[:4] * 20),
    ]
    return corrupted[seed % 10] if seed % 10 < 3 else text


def test_text_features_compute_byte_and_word_ratios():
    features = text_features(pa.array(["go go go go\nA1!#", None, "go"]))
    assert dict(zip(FEATURES, features[0])) == pytest.approx(
        dict.fromkeys(
            ["capitals", "digits", "line_ends", "exclamations", "symbols"], 1 / 16
        )
        | {"sentence_marks": 0, "log_words": np.log(6), "log_word_length": np.log(3.4)}
        | {"stuttered_words": 3 / 5, "repeated_words": 3 / 5, "repeated_phrases": 1 / 3}
    )
    assert not features[1].any()
    assert features[2][FEATURES.index("stuttered_words")] == 0


def test_negative_risk_triggers_gradient_ascent():
    trusted = np.array([0.9, 2.0])
    assert non_negative_gradient(0.5, trusted, corpus=np.array([0.7, 5.0])) == [
        5 - 2 * 0.5 * 2
    ]
    assert non_negative_gradient(0.5, trusted, corpus=np.array([0.3, 5.0])) == [
        -(5 - 0.5 * 2)
    ]


def test_learns_quality_and_class_prior_without_negative_labels(spark, like_a_cluster):
    features_df = describe(
        documents(spark, [(doc_id, make_web_text(doc_id)) for doc_id in range(3000)])
    )
    trusted = [(doc_id,) for doc_id in range(1000) if doc_id % 10 >= 3] + [
        (None,),
        (3,),
        (-1,),
    ]
    model = train(
        features_df, create_small_df(spark, trusted, "doc_id bigint"), sample_rows=500
    )
    assert model.prior == pytest.approx(0.7, abs=0.04)
    scores = model.score(features_df).filter("doc_id >= 1000")
    assert (
        scores.selectExpr("avg(int((score >= 0.3) = (doc_id % 10 >= 3)))").first()[0]
        > 0.98
    )


@pytest.mark.parametrize("trusted", [[], [(1,), (2,), (4,)]])
def test_scores_edge_case_rows(spark, trusted):
    features_df = describe(documents(spark, make_edge_case_rows()))
    scores = (
        train(features_df, create_small_df(spark, trusted, "doc_id bigint"))
        .score(features_df)
        .collect()
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (3, 4, 5)] == [0, 0, 0]


def test_empty_input_returns_no_scores(spark):
    features_df = describe(documents(spark, []))
    assert train(features_df, features_df).score(features_df).count() == 0


def test_per_class_recall_on_held_out_documents(spark, data_dir):
    held_out_df = (
        quality_scores(spark, data_dir)
        .join(LABELS.read(spark, data_dir), "doc_id")
        .filter("held_out")
    )
    recalls = (
        held_out_df.selectExpr("quality", "int(predicted = quality) AS hit")
        .groupBy("quality")
        .avg("hit")
        .collect()
    )
    assert len(recalls) == 2
    assert all(recall > 0.9 for _, recall in recalls)
