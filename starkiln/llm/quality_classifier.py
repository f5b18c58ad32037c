"""A text quality classifier trained by positive-unlabelled (PU) learning, which needs no negative examples.

Web text is a mixture of positive (good) and negative (bad) documents, and the class prior is the positive fraction.
The loss on negatives therefore equals the loss on all text minus the prior times the loss on trusted text. This
estimate is unbiased, and is constrained to be non-negative to prevent overfitting (Kiryo et al., 2017). The prior is
estimated from the fraction of the corpus that scores as high as trusted text (Garg et al., 2021).
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm.tables import DOCUMENTS, LABELS, bounded_sample, in_fold
from starkiln.llm.tasks import add_text_columns
from starkiln.llm.text_features import FEATURES, text_features
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3

_INITIAL_STEPS = 600
_CORPUS_PASSES = 3
_STEPS_PER_PASS = 100
_LEARNING_RATE = 0.05
_SCORE_BINS = 1000
_BOUND_FAILURE_PROBABILITY = 0.1


class LinearModel(NamedTuple):
    """A linear model with one weight per standardised feature, followed by the bias."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def inputs(self) -> list[Column]:
        feature_stats = zip(
            FEATURES, self.centre.tolist(), self.spread.tolist(), strict=True
        )
        return [
            *((F.col(name) - mean) / std for name, mean, std in feature_stats),
            F.lit(1.0),
        ]

    def score(self) -> Column:
        margin = sum(
            column * weight
            for column, weight in zip(self.inputs(), self.weights.tolist(), strict=True)
        )
        return (1 + F.tanh(margin / 2)) / 2

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self.centre) / self.spread, np.ones(len(features))]
        )


class QualityModel(NamedTuple):
    """The estimated class prior (fraction of good documents) and the classifier trained with it."""

    prior: float
    classifier: LinearModel

    def score(self, described: DataFrame) -> DataFrame:
        """Replace the feature columns from :func:`describe` with a ``score`` in [0, 1]. Texts without words score 0."""
        score = F.when(F.col("log_words") > 0, self.classifier.score()).otherwise(0.0)
        return described.withColumn("score", score).drop(*FEATURES)


def describe(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full text's features per row, treating null as empty. Other columns are dropped."""
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return materialize(
        add_text_columns(
            docs,
            lambda texts: list(text_features(texts).T.copy()),
            schema,
            keep=["doc_id"],
        )
    )


@scratch_scope()
def train(
    described: DataFrame, trusted: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train a model with the ``doc_id`` values in ``trusted`` as positives and the whole corpus as unlabelled data.

    The prior and the risk are computed over all rows. Gradient steps use at most ``sample_rows`` trusted and as many
    unlabelled rows, with a variance-reduction correction from the latest full pass (Johnson and Zhang, 2013). Null,
    duplicate and unknown trusted ids have no effect. If there is no trusted text, the classifier always returns 0.5.
    """
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    train_df = lookup_join(
        described.filter("log_words > 0"), trusted_ids, ["doc_id"], small=False
    )
    train_df = materialize(train_df.fillna(False, "trusted"))
    samples = [
        np.column_stack(
            bounded_sample(df, sample_rows, "doc_id", *FEATURES)
            .select(*FEATURES)
            .toArrow()
            .columns
        )
        for df in (train_df.filter("trusted"), train_df)
    ]
    model = LinearModel(
        np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(len(FEATURES) + 1)
    )
    if not len(samples[0]):
        return QualityModel(0.5, model)
    model = model._replace(
        centre=samples[1].mean(axis=0), spread=np.maximum(samples[1].std(axis=0), 1e-3)
    )
    positive, unlabelled = map(model.standardised, samples)

    def logistic_gradient(weights: np.ndarray) -> np.ndarray:
        """Compute the logistic loss gradient for classifying trusted versus unlabelled rows."""
        positive_gradient = (_scores(positive, weights) - 1) @ positive / len(positive)
        return positive_gradient + _scores(unlabelled, weights) @ unlabelled / len(
            unlabelled
        )

    prior = estimate_prior(
        train_df,
        _optimise_with_adam(model, logistic_gradient, _INITIAL_STEPS, decay=0.01),
    )
    return QualityModel(
        prior, _minimise_risk(model, train_df, [positive, unlabelled], prior)
    )


def estimate_prior(df: DataFrame, ranking_model: LinearModel) -> float:
    """Estimate the class prior, i.e. the fraction of good documents.

    Above a score threshold that only good text reaches, the prior equals the fraction of the corpus divided by the
    fraction of trusted rows. The threshold is chosen to minimise the upper confidence bound of this ratio.
    """
    counts = (
        df.groupBy(F.floor(ranking_model.score() * _SCORE_BINS))
        .agg(F.count("*"), F.count_if("trusted"))
        .collect()
    )
    _, corpus, trusted = np.cumsum(sorted(counts, reverse=True), axis=0).T
    corpus_fraction = corpus[trusted > 0] / corpus[-1]
    trusted_fraction = trusted[trusted > 0] / trusted[-1]
    slack = sum(
        np.sqrt(np.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * size))
        for size in (corpus[-1], trusted[-1])
    )
    best_idx = np.argmin((corpus_fraction + slack) / trusted_fraction)
    return float(corpus_fraction[best_idx] / trusted_fraction[best_idx])


def non_negative_gradient(
    prior: float, trusted: np.ndarray, corpus: np.ndarray
) -> np.ndarray:
    """Compute the gradient of ``prior * R(trusted as good) + max(0, R(corpus as bad) - prior * R(trusted as bad))``.

    ``R`` is the mean sigmoid loss, so ``trusted`` and ``corpus`` each hold a mean score followed by its gradient. When
    the negative-class risk inside the ``max`` is below 0, the step performs gradient ascent on that risk instead.
    """
    negative_risk = corpus - prior * trusted
    return (
        -negative_risk[1:]
        if negative_risk[0] < 0
        else negative_risk[1:] - prior * trusted[1:]
    )


def _minimise_risk(
    model: LinearModel, df: DataFrame, samples: list[np.ndarray], prior: float
) -> LinearModel:
    def sample_score_and_gradient(weights: np.ndarray) -> np.ndarray:
        scored = ((_scores(sample, weights), sample) for sample in samples)
        return np.array(
            [
                [score.mean(), *(score * (1 - score)) @ sample / len(sample)]
                for score, sample in scored
            ]
        )

    def gradient(
        weights: np.ndarray, correction: np.ndarray | float = 0.0
    ) -> np.ndarray:
        return non_negative_gradient(
            prior, *(sample_score_and_gradient(weights) + correction)
        )

    model = _optimise_with_adam(model, gradient, _INITIAL_STEPS, decay=0.001)
    for _ in range(_CORPUS_PASSES):
        correction = _full_batch_score_and_gradient(
            df, model
        ) - sample_score_and_gradient(model.weights)
        model = _optimise_with_adam(
            model,
            partial(gradient, correction=correction),
            _STEPS_PER_PASS,
            decay=0.001,
        )
    return model


def _full_batch_score_and_gradient(df: DataFrame, model: LinearModel) -> np.ndarray:
    """Compute the mean score and its gradient over the trusted rows and over the whole corpus."""
    terms = [
        F.col("score"),
        *(F.expr("score * (1 - score)") * column for column in model.inputs()),
    ]
    means = (
        F.array(*(F.avg(F.when(mask, term)) for term in terms))
        for mask in (F.col("trusted"), F.lit(True))
    )
    return np.array(df.withColumn("score", model.score()).agg(*means).first())


def _scores(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(inputs @ weights / 2)) / 2


def _optimise_with_adam(
    model: LinearModel,
    gradient: Callable[[np.ndarray], np.ndarray],
    steps: int,
    decay: float,
) -> LinearModel:
    """Run Adam with weight decay and a learning rate that decays linearly to zero."""
    weights, (moment1, moment2) = model.weights, np.zeros((2, len(model.weights)))
    for step, lr in enumerate(np.linspace(_LEARNING_RATE, 0, steps), 1):
        grad = gradient(weights) + decay * np.append(weights[:-1], 0)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        weights = weights - lr * moment1 / (1 - 0.9**step) / (
            np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8
        )
    return model._replace(weights=weights)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training only on the positive labels outside a 20% holdout."""
    held_out = in_fold(0, 5)
    features = describe(DOCUMENTS.read(spark, data_dir))
    model = train(
        features,
        LABELS.read(spark, data_dir).filter(~held_out & (F.col("quality") == 1)),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return model.score(features).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
