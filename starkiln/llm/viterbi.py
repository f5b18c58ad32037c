"""Batched Viterbi decoding with a constant penalty for each label transition."""

from typing import NamedTuple

import numpy as np

from starkiln.llm.arrays import sizes_to_offsets, concat_ranges


class Spans(NamedTuple):
    """Ordered runs of a single label. Starts and stops are offsets into the concatenated sequences."""

    starts: np.ndarray
    stops: np.ndarray
    labels: np.ndarray


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> Spans:
    """Maximize each sequence's score minus penalties. ``scores`` has one row per label; ties go to the first label."""
    relative_scores = _forward_pass(scores, offsets, penalty)
    # When backtracking, a path keeps its label until that label trails the best by more than the penalty.
    last_switch = np.maximum.accumulate(
        np.where(
            relative_scores < -penalty,
            np.arange(relative_scores.shape[1], dtype=np.int32),
            -1,
        ),
        axis=1,
    )
    seq_starts = offsets[:-1]
    stops = offsets[1:]
    span_chunks = [np.zeros((3, 0), np.int64)]
    while (is_active := seq_starts < stops).any():
        seq_starts = seq_starts[is_active]
        stops = stops[is_active]
        labels = relative_scores[:, stops - 1].argmax(axis=0)
        starts = np.maximum(last_switch[labels, stops - 1] + 1, seq_starts)
        span_chunks.append(np.stack([starts, stops, labels]))
        stops = starts
    spans = np.concatenate(span_chunks, axis=1)
    return Spans(*spans[:, np.argsort(spans[0])])


def _forward_pass(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the score of the best path ending in each label, relative to the overall best at that position.

    Each time step is vectorized across sequences. Sorting by descending length keeps active sequences contiguous.
    """
    lengths = np.diff(offsets)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(active_counts)
    packed_indices = step_offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(length_rank, lengths)
    trellis = np.empty_like(scores)
    trellis[:, packed_indices] = scores
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, count in zip(
        step_offsets.tolist(), active_counts.tolist(), strict=False
    ):
        step_scores = trellis[:, start : start + count]
        step_scores += prev_scores[:, :count]
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = np.maximum(step_scores, -penalty)
    return trellis.take(packed_indices, axis=1)
