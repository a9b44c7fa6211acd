"""Viterbi decoding for sequence labelling with a constant penalty per label transition."""

from __future__ import annotations

import numpy as np

STEPS_PER_BATCH = 1024


def best_path(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the ``(label, start, end)`` runs that maximise total integer ``scores[label, step]`` minus penalties.

    The Viterbi recurrence is vectorised over batches of steps. The score of a path ending in a label is that
    label's cumulative score plus its best entry score so far. Entry scores are updated until convergence,
    which takes one iteration per transition. Ties go to the lower label and the earlier transition.
    """
    num_labels, num_steps = scores.shape
    cumulative_scores = np.zeros((num_labels, num_steps + 1), np.int64)
    np.cumsum(scores, axis=1, out=cumulative_scores[:, 1:])
    entry_scores = np.zeros_like(cumulative_scores)
    for offset in range(0, num_steps, STEPS_PER_BATCH):
        cumulative, entry = (
            array[:, offset : offset + STEPS_PER_BATCH + 1]
            for array in (cumulative_scores, entry_scores)
        )
        entry[:, 1:] = entry[:, :1]
        while (
            (candidate := (cumulative + entry).max(axis=0) - penalty - cumulative)
            > entry
        ).any():
            np.maximum.accumulate(np.maximum(candidate, entry), axis=1, out=entry)

    runs, end = [], num_steps
    while end:
        label = int((cumulative_scores[:, end] + entry_scores[:, end - 1]).argmax())
        start = int(entry_scores[label].searchsorted(entry_scores[label, end - 1]))
        runs.append((label, start, end))
        end = start
    return runs[::-1]
