"""Language identification for documents and for spans within multilingual documents.

Each word's script determines its candidate languages, which are scored with naive Bayes over character n-grams.
Viterbi decoding then labels the words with a penalty for each language switch, so that a foreign sentence starts a
new span but a single loanword does not.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import BadDataError
from starkiln.llm.arrays import (
    TextBatch,
    WordBoundaries,
    parent_indices,
    sums,
    to_binary_array,
    to_list_array,
)
from starkiln.llm.scripts import N_SCRIPTS, NO_LETTER, script_numbers
from starkiln.llm.tables import DOCUMENTS, in_fold, uniform
from starkiln.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    add_text_columns,
    map_batches,
    split_text_batches,
)
from starkiln.llm.viterbi import viterbi_decode
from starkiln.sources.scratch import create_small_df

UNDETERMINED = "und"

# The model stores one weight per language and hash bucket, so this caps its size at 64 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.02
_MIN_SCRIPT_SHARE = 0.02
_MIN_WORD_SCORE = -6.0
_EXCLUDED_SCORE = -1e4

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, stop: bigint>>"


class _Lexicon(NamedTuple):
    """A batch's words and their vocabulary, stored as lowercase code points with 0 for non-letters.

    Vocabulary entries include trailing whitespace. ``entries`` maps each word to its vocabulary index.
    """

    words: WordBoundaries
    entries: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        words = texts.words()
        encoded = to_binary_array(
            texts.data, np.append(words.starts, len(texts.data))
        ).dictionary_encode()
        vocabulary = TextBatch.of(encoded.dictionary)
        # A zero byte delimits vocabulary entries and also marks the next word's leading boundary.
        delimited = np.insert(
            np.maximum(vocabulary.data, 1), vocabulary.offsets[:-1], 0
        ).tobytes()
        code_points = np.frombuffer(
            delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        scripts = script_numbers()[code_points]
        offsets = np.append(np.flatnonzero(code_points == 0), len(code_points))
        return cls(
            words,
            encoded.indices.to_numpy(),
            code_points * (scripts != NO_LETTER),
            scripts,
            offsets,
        )

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket at every position, or ``_BUCKETS`` for an invalid n-gram.

        A valid n-gram contains at least one letter and has non-letters only at its ends.
        """
        size = len(self.letters)
        padded = np.append(self.letters, np.zeros(_MAX_NGRAM_LENGTH, np.uint32))
        hashes = np.zeros(size, np.uint32)
        has_letter = np.zeros(size, bool)
        within_word = np.ones(size, bool)
        for offset in range(_MAX_NGRAM_LENGTH):
            letters = padded[offset : offset + size]
            hashes = ((hashes ^ (hashes >> 15)) + letters + 1) * np.uint32(0x9E3779B1)
            has_letter |= letters != 0
            yield np.where(
                has_letter & within_word, hashes >> (32 - _BUCKET_BITS), _BUCKETS
            ).astype(np.intp)
            within_word &= (letters != 0) | (offset == 0)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding each language's n-gram bucket log-probabilities and the scripts it uses."""

    languages: Sequence[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def label(self, batch: pa.Array, switch_penalty: float) -> Columns:
        texts = TextBatch.of(batch)
        if not self.languages:
            return [UNDETERMINED] * len(batch), np.zeros(len(batch)), [[]] * len(batch)
        lexicon = _Lexicon.of(texts)
        n_letters = sums(lexicon.scripts != NO_LETTER, lexicon.offsets)
        word_indices = np.flatnonzero(n_letters[lexicon.entries])
        entries = lexicon.entries[word_indices]
        offsets = np.searchsorted(word_indices, lexicon.words.offsets)
        entry_scores, is_known = self._score(lexicon)
        scores = entry_scores.take(entries, axis=1)
        spans = viterbi_decode(scores, offsets, switch_penalty)

        # Each span contributes its letter count to its language, weighted by the span's confidence.
        bounds = np.append(spans.starts, len(entries))
        span_offsets = np.searchsorted(spans.starts, offsets)
        span_scores = np.stack([sums(row, bounds, np.float64) for row in scores])
        confidence = np.exp(
            span_scores[spans.labels, np.arange(len(spans.labels))]
            - np.logaddexp.reduce(span_scores)
        )
        support = np.zeros((len(batch), len(self.languages)))
        text_indices = parent_indices(span_offsets)
        np.add.at(
            support,
            (text_indices, spans.labels),
            confidence * sums((n_letters * is_known)[entries], bounds),
        )
        total_letters = sums(n_letters[entries], offsets)

        names = pa.array([*self.languages, UNDETERMINED])
        byte_bounds = (
            lexicon.words.starts[word_indices[spans.starts]],
            lexicon.words.stops[word_indices[spans.stops - 1]],
        )
        fields = [
            names.take(spans.labels),
            *(
                _byte_to_char_offsets(texts, bound, text_indices)
                for bound in byte_bounds
            ),
        ]
        return (
            names.take(
                np.where(total_letters > 0, support.argmax(axis=1), len(self.languages))
            ),
            np.minimum(support.max(axis=1) / np.maximum(total_letters, 1), 1.0),
            to_list_array(
                pa.StructArray.from_arrays(fields, ["lang", "start", "stop"]),
                span_offsets,
            ),
        )

    def _score(self, lexicon: _Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's per-language scores (0 for the best) and whether any language uses its script.

        Candidate languages are those whose scripts cover the most letters in the word.
        """
        ngrams = list(lexicon.grams())
        weights = np.pad(self.log_probabilities, [(0, 0), (0, 1)])
        coverage = np.stack(
            [
                sums(mask[lexicon.scripts], lexicon.offsets, np.int32)
                for mask in self.uses_script
            ]
        )
        scores = np.stack(
            [
                sums(
                    sum(row[buckets] for buckets in ngrams), lexicon.offsets, np.float32
                )
                for row in weights
            ]
        )
        is_candidate = coverage == coverage.max(axis=0)
        is_known = coverage.any(axis=0)
        # Average over n-gram lengths, since each character appears in n-grams of every length.
        scores = (
            scores - np.where(is_candidate, scores, -np.inf).max(axis=0)
        ) / _MAX_NGRAM_LENGTH
        return (
            np.where(
                is_candidate,
                np.maximum(scores, _MIN_WORD_SCORE) * is_known,
                _EXCLUDED_SCORE,
            ),
            is_known,
        )


def _byte_to_char_offsets(
    texts: TextBatch, byte_offsets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    continuations = np.flatnonzero(texts.data >> 6 == 2)
    text_starts = texts.offsets[text_indices]
    return (
        byte_offsets
        - text_starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, text_starts)
        )
    )


def train(labelled: DataFrame, docs_per_language: int = 5000) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, sampling up to roughly ``docs_per_language`` rows per language.

    Rows with a null or ``und`` label and texts without letters are ignored.
    """
    labelled = labelled.filter(F.col("lang") != UNDETERMINED).select(
        "doc_id", "text", "lang"
    )
    doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise BadDataError(f"The column lang has over {MAX_LANGUAGES} values.")
    sample_rates = [
        (lang, index, docs_per_language / n_docs)
        for index, (lang, n_docs) in enumerate(doc_counts)
    ]
    sample_rates = create_small_df(
        labelled.sparkSession, sample_rates, "lang string, language int, rate double"
    )
    is_sampled = uniform("doc_id", "text") < F.col("rate")
    sample = (
        labelled.join(F.broadcast(sample_rates), "lang")
        .filter(is_sampled)
        .select("text", "language")
    )
    partial_counts = map_batches(
        sample, _count_features, "language int, feature int, count double"
    )
    totals = partial_counts.groupBy("language", "feature").sum("count").toArrow()

    counts = np.zeros((len(doc_counts), _BUCKETS + N_SCRIPTS))
    language, feature, count = (column.to_numpy() for column in totals.columns)
    counts[language, feature] = count
    has_features = counts.any(axis=1)
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts[has_features], [_BUCKETS], axis=1)
    )
    return LanguageModel(
        [
            lang
            for (lang, _), has_letters in zip(doc_counts, has_features, strict=True)
            if has_letters
        ],
        np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _BUCKETS).astype(
            np.float32
        ),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def _count_features(batches: Batches) -> Iterator[Columns]:
    """Yield one task's feature counts per language: n-gram bucket counts, followed by letter counts per script."""
    totals: dict[int, np.ndarray] = {}
    for batch in split_text_batches(batches):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            lexicon = _Lexicon.of(
                TextBatch.of(batch["text"].filter(languages == language))
            )
            occurrences = np.bincount(lexicon.entries)[parent_indices(lexicon.offsets)]
            ngram_counts = sum(
                np.bincount(buckets, occurrences, _BUCKETS + 1)[:-1]
                for buckets in lexicon.grams()
            )
            script_counts = np.bincount(
                lexicon.scripts, occurrences * (lexicon.scripts != NO_LETTER), N_SCRIPTS
            )
            totals[language] = totals.get(language, 0.0) + np.concatenate(
                [ngram_counts, script_counts]
            )
    for language, counts in totals.items():
        features = np.flatnonzero(counts)
        yield np.full(len(features), language), features, counts[features]


def predict_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the dominant language ``lang_pred``, its ``score``, and single-language ``spans`` as character ranges.

    The score is the confidence-weighted fraction of letters in that language; ties go to the first language by name.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Texts in an
    unknown script score 0. Rows are processed independently, long texts are not truncated, and empty input produces
    empty output. The ``keep`` columns (all by default) are retained; the new columns overwrite any of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    batch_bytes = 16 * BATCH_BYTES // max(8, len(model.languages))
    return add_text_columns(
        docs,
        lambda texts: broadcast_model.value.label(texts, switch_penalty),
        _RESULT_SCHEMA,
        keep,
        batch_bytes,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the documents that score at least ``min_score`` for a known language, with their columns unchanged."""
    predictions = predict_languages(
        docs.select("text", F.struct("*").alias("doc")), model, keep=["doc"]
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("doc.*")


def held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out to evaluate accuracy."""
    return in_fold(2, 4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained on 75% of the documents."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", held_out())
    return predict_languages(
        docs, train(docs.filter("NOT held_out")), keep=["doc_id", "held_out"]
    )
