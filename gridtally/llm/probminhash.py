"""Weighted word shingles, their probability Jaccard similarity, and its ProbMinHash estimate.

A shingle's weight is its occurrence count. For weights x and y, the similarity is the sum over shared shingles i of
1 / sum_j max(x_j / x_i, y_j / y_i) (Moulton and Jiang, 2018). Without repeated shingles, this reduces to the
standard Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from gridtally.llm.arrays import (
    Ragged,
    as_list,
    lengths_to_bounds,
    run_start_mask,
    hash_rows,
    mix64,
    concat_ranges,
)

# Maximum number of Poisson arrivals to sample ahead in one iteration.
_ARRIVAL_BATCH_SIZE = 1 << 18


def compute_shingles(texts: Ragged, shingle_size: int) -> Ragged:
    """Return the sorted hashes of each text's shingles of ``shingle_size`` lowercased, whitespace-separated words.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    tokens = pc.utf8_split_whitespace(texts.to_binary().view(pa.string()))
    encoded = tokens.values.dictionary_encode()
    vocabulary = as_list(pc.utf8_lower(encoded.dictionary).view(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    counts = np.diff(lengths_to_bounds(is_word)[tokens.offsets.to_numpy()])

    # Zero-pad each text so that shingles never cross into the next one.
    starts = lengths_to_bounds(counts + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    counts = np.where(counts > 0, np.maximum(counts - shingle_size + 1, 1), 0)
    shingles = Ragged(
        hash_rows(sliding_window_view(padded, shingle_size))[
            concat_ranges(starts[:-1], counts)
        ],
        lengths_to_bounds(counts),
    )
    for row in shingles:
        row.sort()
    return shingles


def compute_signatures(shingles: Ragged, num_registers: int) -> np.ndarray:
    """Return one signature per text, holding the first shingle to arrive at each register (Ertl, 2020, ProbMinHash1a).

    Each shingle arrives at random registers as a Poisson process, seeded by its hash and with its weight as the rate.
    Sampling stops once its arrival time exceeds that of every register of its text, so most shingles of a long text
    need only one sample. The probability that two texts match in a register equals their similarity.
    """
    text_indices = shingles.owners()
    run_starts = np.flatnonzero(
        run_start_mask(shingles.values) | run_start_mask(text_indices)
    )
    elements = shingles.values[run_starts]
    text_indices = text_indices[run_starts]
    weights = np.diff(run_starts, append=len(shingles.values))
    min_times = np.full(len(shingles) * num_registers, np.inf)
    signatures = np.zeros(len(shingles) * num_registers, np.uint64)
    last_times = np.zeros(len(elements))
    num_sampled = 0
    while len(elements):
        batch_size = max(1, min(num_sampled, _ARRIVAL_BATCH_SIZE // len(elements)))
        random_bits = mix64(
            elements
            + mix64(
                np.arange(
                    num_sampled + 1, num_sampled + batch_size + 1, dtype=np.uint64
                )
            )[:, None]
        )
        uniform = ((random_bits >> np.uint64(24)) + 0.5) / 2.0**40
        times = last_times + np.cumsum(-np.log(uniform), axis=0) / weights
        slots = text_indices * num_registers + (
            (random_bits & np.uint64(0xFFFFFF)).astype(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[slots])
        signatures[slots.ravel()[min_indices]] = elements[min_indices % len(elements)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        elements = elements[active]
        text_indices = text_indices[active]
        weights = weights[active]
        last_times = times[-1][active]
        num_sampled += batch_size
    return signatures.reshape(-1, num_registers)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two sorted shingle arrays.

    With shingles sorted by x / y, max(x_j / x_i, y_j / y_i) is the y ratio for j < i and the x ratio for j >= i.
    """
    combined = np.concatenate([left, right])
    order = np.argsort(combined, kind="stable")
    element_ids = np.cumsum(run_start_mask(combined[order])) - 1
    x = np.bincount(element_ids, order < len(left))
    y = np.bincount(element_ids) - x
    ratio_order = np.argsort(x / (x + y))
    x, y = x[ratio_order], y[ratio_order]
    x_suffix_sum = len(left) - np.cumsum(x) + x
    y_prefix_sum = np.cumsum(y) - y
    is_shared = x * y > 0
    return float(
        np.sum((x * y)[is_shared] / (x_suffix_sum * y + y_prefix_sum * x)[is_shared])
    )


class SimilarityUpperBounds:
    """Computes upper bounds on the similarity of one text to many. The bounds are exact if no shingle is repeated.

    In the term for shingle i, x contributes at least its total weight, and y at least the weight of the shingles
    missing from x. ``shingles`` must be encoded as small integers, with equal values adjacent within each text.
    """

    def __init__(self, shingles: Ragged):
        self._shingles = shingles
        self._weights = np.zeros(shingles.values.max(initial=0) + 1, np.int32)
        self._heaviest = np.array(
            [
                np.diff(np.flatnonzero(run_start_mask(row)), append=len(row)).max()
                for row in shingles
            ]
        )

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        query_shingles = self._shingles[row]
        candidate_shingles = self._shingles.take(candidates)
        np.add.at(self._weights, query_shingles, 1)
        weights = self._weights[candidate_shingles.values]
        self._weights[query_shingles] = 0
        is_first = run_start_mask(candidate_shingles.values)
        is_first[candidate_shingles.bounds[:-1]] = True
        shared_weight, missing_weight = (
            np.diff(lengths_to_bounds(terms)[candidate_shingles.bounds])
            for terms in (weights * is_first, weights == 0)
        )
        return shared_weight / (
            len(query_shingles) + missing_weight / self._heaviest[candidates]
        )
