"""Maximal-scoring segments of a sequence and their statistical significance."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, expm1, lgamma, log
from typing import NamedTuple

import numpy as np


class _Segment(NamedTuple):
    """``low`` and ``high`` are the prefix sums at its ends; ``lower`` indexes the last segment with a smaller ``low``."""

    start: int
    stop: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, stop and sum of every maximal-scoring segment, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and right.
    """
    prefix_sums = np.cumsum(scores)
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[_Segment] = []
    for index, high, score in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        scores[positive_indices].tolist(),
    ):
        start = index
        low = high - score
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].low >= low:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].high >= high:
                break
            merged = segments[lower]
            del segments[lower:]
            start = merged.start
            low = merged.low
            lower = merged.lower
        segments.append(_Segment(start, index + 1, low, high, lower))
    return [
        (segment.start, segment.stop, segment.high - segment.low)
        for segment in segments
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Karlin-Altschul null model: expect ``rate * n * exp(-decay * s)`` segments scoring at least s in n steps."""

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, background_scores: Sequence[float], num_steps: int, floor: float
    ) -> "ExtremeValues":
        """Fit an exponential tail to the segment scores of at least ``floor`` in ``num_steps`` of background data.

        Adds a pseudo-observation with an excess of 1, as expected of true log-odds, so the fit works with no samples.
        """
        excesses = [score - floor for score in background_scores if score >= floor] + [
            1.0
        ]
        decay = len(excesses) / sum(excesses)
        return cls(
            len(excesses) / max(num_steps, 1) * exp(min(decay * floor, 500)), decay
        )

    def surprise(self, score: float, num_steps: int) -> float:
        """Return the negative log of the E-value, the expected number of segments scoring at least ``score``."""
        return self.decay * score - log(self.rate * num_steps)

    def evidence(self, scores: Sequence[float], num_steps: int) -> float:
        """Return the negative log p-value of the top k segment scores, for the most significant k.

        Uses the Gumbel distribution for one segment and the sum statistic of Karlin and Altschul (1993) for several.
        """
        max_evidence = total = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), 1):
            normalized_score = self.surprise(score, num_steps)
            total += normalized_score
            if count == 1:
                max_evidence = (
                    total if total > 30 else -log(-expm1(-exp(min(-total, 30))))
                )
            elif normalized_score > 0 and total > count:
                max_evidence = max(
                    max_evidence,
                    total
                    - (count - 1) * log(total)
                    + lgamma(count + 1)
                    + lgamma(count),
                )
        return max_evidence
