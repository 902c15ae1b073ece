"""Batched Viterbi decoding with a constant penalty for every label transition."""

import numpy as np

_CHUNK_STEPS = 128


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode concatenated sequences and return the start index and label of every span, in order.

    ``scores`` is an integer array of shape (labels, steps). Ties prefer the current label, then the lowest label index.
    """
    num_labels, num_steps = scores.shape
    is_start = np.zeros(num_steps + 1, bool)
    is_start[offsets] = True
    path_scores = _forward_pass(scores, is_start[:-1], penalty)

    # The best path switches into a label wherever that label trailed by more than the penalty at the previous step.
    switch_points = np.flatnonzero(
        np.roll(path_scores < -penalty, 1, axis=1) | is_start[:-1]
    )
    span_labels = np.full(num_steps, -1)
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    while len(ends):
        best_labels = path_scores[:, ends].argmax(axis=0)
        starts = (
            switch_points[
                np.searchsorted(switch_points, best_labels * num_steps + ends, "right")
                - 1
            ]
            - best_labels * num_steps
        )
        span_labels[starts] = best_labels
        ends = starts[~is_start[starts]] - 1
    starts = np.flatnonzero(span_labels >= 0)
    return starts, span_labels[starts]


def _forward_pass(scores: np.ndarray, is_start: np.ndarray, penalty: int) -> np.ndarray:
    """Return each label's best path score at every step, relative to the best score over all labels.

    Steps are split into chunks that are processed together, each from a guessed initial state. Chunks with a wrong
    guess are recomputed. Path scores quickly stop depending on the initial state, so two passes are usually enough.
    """
    num_labels, num_steps = scores.shape
    padding = -num_steps % _CHUNK_STEPS
    num_chunks = (num_steps + padding) // _CHUNK_STEPS
    scores = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, num_chunks, _CHUNK_STEPS)
        .transpose(2, 0, 1)
        .copy()
    )
    is_continuation = (
        ~np.pad(is_start, (0, padding)).reshape(num_chunks, _CHUNK_STEPS).T
    )
    path_scores = np.empty_like(scores)
    initial_states = np.zeros((num_labels, num_chunks), scores.dtype)
    stale = np.arange(num_chunks)
    while len(stale):
        carry = initial_states[:, stale]
        chunk_scores = scores.take(stale, axis=2)
        carry_mask = is_continuation.take(stale, axis=1)
        for step in range(_CHUNK_STEPS):
            chunk_scores[step] += carry * carry_mask[step]
            chunk_scores[step] -= chunk_scores[step].max(axis=0)
            carry = np.maximum(chunk_scores[step], -penalty)
        path_scores[:, :, stale] = chunk_scores
        final_states = np.maximum(path_scores[-1, :, :-1], -penalty)
        stale = np.flatnonzero((final_states != initial_states[:, 1:]).any(axis=0)) + 1
        initial_states[:, 1:] = final_states
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_steps]
