"""Geometric primitives for an exact cosine similarity join based on the pigeonhole principle.

Unit vectors with a cosine of at least t lie within a squared distance of 2 - 2t. However their coordinates are split
into blocks, some block uses no more than its proportional share of that budget. A random rotation first spreads
every difference over all blocks, so that few distant pairs are close in any one of them.

Rotated coordinates are quantized to int8, and the budget is widened by the maximum quantization error. All block
distances are then exact in single precision, so every task agrees on a pair's first matching block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod, sqrt
from statistics import NormalDist

import numpy as np

from gridtally.llm.arrays import mix64, concat_ranges

BLOCK_SIZE = 8

# Quantization steps per root mean square (RMS) of a rotated coordinate, so that int8 covers 4 RMS either side of zero.
_QUANTIZATION_STEPS = 32

_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 256, 2048

# Row indices, column indices, and a boolean mask of the selected (row, column) pairs.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two so that squaring neither overflows nor underflows."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Normalize, pad to whole blocks and rotate. The rotation alternates sign flips and Hartley transforms."""
    vectors = rescale(vectors)
    rotated = np.pad(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        ((0, 0), (0, -vectors.shape[1] % BLOCK_SIZE)),
    )
    for sign_flips in (
        mix64(np.arange(3 * rotated.shape[1], dtype=np.uint64)).reshape(3, -1) % 2
    ):
        spectrum = np.fft.fft(np.where(sign_flips, -rotated, rotated), norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return rotated


def encode(vectors: np.ndarray) -> np.ndarray:
    """Rotate vectors and quantize them to int8. Clipping only reduces distances, so it causes no false negatives."""
    rotated = rotate(vectors)
    return np.clip(
        np.rint(rotated * _QUANTIZATION_STEPS * sqrt(rotated.shape[1])), -127, 127
    ).astype(np.int8)


def code_distance_budget(threshold: float, num_dims: int = BLOCK_SIZE) -> int:
    """Return the share of a similar pair's maximum squared code distance allotted to ``num_dims`` coordinates."""
    return int(num_dims * (_QUANTIZATION_STEPS * sqrt(2 - 2 * threshold) + 1) ** 2) + 1


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the double-precision cosine similarity of every vector in ``left`` with every vector in ``right``."""
    left, right = rescale(left), rescale(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


@dataclass(frozen=True)
class Grid:
    """Partitions one block into cells, with ``cuts`` holding the bin edges along each coordinate."""

    cuts: list[np.ndarray]

    @classmethod
    def balanced(
        cls, min_cells: float, means: np.ndarray, stddevs: np.ndarray
    ) -> "Grid":
        """Build at least ``min_cells`` cells, evenly filled if the coordinates are normal, as rotated ones nearly are."""
        bin_counts = [1] * BLOCK_SIZE
        while prod(bin_counts) < min_cells:
            bin_counts[bin_counts.index(min(bin_counts))] += 1
        quantiles = [
            np.array([NormalDist().inv_cdf(i / count) for i in range(1, count)])
            for count in bin_counts
        ]
        return cls(
            [
                np.unique(np.rint(mean + stddev * z))
                for mean, stddev, z in zip(means, stddevs, quantiles)
            ]
        )

    def visits(
        self, points: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each point to its home cell and replicate it to the higher-numbered cells within ``budget``.

        Returns point indices, cell ids and a mask of the home cells. Two points within the budget of each other are
        thus compared exactly once, in the higher-numbered of their home cells.
        """
        rows = np.arange(len(points))
        remaining_budget = np.full(len(points), float(budget))
        cells = np.zeros(len(points), np.int64)
        home_cells = np.zeros(len(points), np.int64)
        for coordinate, cuts in zip(points.T.astype(np.float64), self.cuts):
            home_cells = home_cells * (len(cuts) + 1) + np.searchsorted(
                cuts, coordinate, "right"
            )
            values, radius = coordinate[rows], np.floor(np.sqrt(remaining_budget))
            min_bin, max_bin = (
                np.searchsorted(cuts, bound, "right")
                for bound in (values - radius, values + radius)
            )
            counts = max_bin - min_bin + 1
            bins, values, edges = (
                concat_ranges(min_bin, counts),
                np.repeat(values, counts),
                np.r_[-np.inf, cuts, np.inf],
            )
            gaps = np.maximum(
                0, np.maximum(edges[bins] - values, values - edges[bins + 1])
            )
            rows = np.repeat(rows, counts)
            remaining_budget = np.repeat(remaining_budget, counts) - gaps**2
            cells = np.repeat(cells, counts) * (len(cuts) + 1) + bins
        keep_mask = cells >= home_cells[rows]
        return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]


class BlockJoin:
    """Finds the candidate pairs of codes for which ``block_index`` is the first block within the distance budget."""

    def __init__(self, codes: np.ndarray, block_index: int, threshold: float):
        self._codes = codes
        self._blocks = codes.reshape(len(codes), -1, BLOCK_SIZE)
        self._block = block_index
        self._budget = code_distance_budget(threshold)
        self._whole_budget = code_distance_budget(threshold, codes.shape[1])

    def candidates(
        self, rows: np.ndarray, columns: np.ndarray | None = None
    ) -> Iterator[Pairs]:
        """Yield candidate pairs between two sets of codes, or within one. A sweep on one axis prunes the range join."""
        sort_keys = self._blocks[:, self._block, -1].astype(np.float64)
        radius = sqrt(self._budget)
        rows = rows[np.argsort(sort_keys[rows])]
        is_self_join = columns is None
        columns = rows if is_self_join else columns[np.argsort(sort_keys[columns])]
        column_keys = sort_keys[columns]
        targets = self._lift(columns, self._block)[1]
        for row_start in range(0, len(rows), _ROWS_AT_ONCE):
            row_batch = rows[row_start : row_start + _ROWS_AT_ONCE]
            probes = self._lift(row_batch, self._block)[0]
            start = (
                row_start
                if is_self_join
                else np.searchsorted(column_keys, sort_keys[row_batch[0]] - radius)
            )
            stop = np.searchsorted(
                column_keys, sort_keys[row_batch[-1]] + radius, "right"
            )
            for column_start in range(start, stop, _COLUMNS_AT_ONCE):
                column_slice = slice(
                    column_start, min(column_start + _COLUMNS_AT_ONCE, stop)
                )
                pair_mask = probes @ targets[column_slice].T <= self._budget
                pair_mask = (
                    np.triu(pair_mask, 1)
                    if is_self_join and column_start == row_start
                    else pair_mask
                )
                if pair_mask.any():
                    yield from self._sift(
                        *_drop_empty_rows_and_columns(
                            row_batch, columns[column_slice], pair_mask
                        )
                    )

    def _sift(
        self, rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
    ) -> Iterator[Pairs]:
        """Filter out pairs whose full codes are too far apart or that already match in an earlier block."""
        left = self._codes[rows].astype(np.float64)
        right = self._codes[columns].astype(np.float64)
        squared_norm_sums = np.add.outer(
            (left * left).sum(axis=1), (right * right).sum(axis=1)
        )
        pair_mask = pair_mask & (
            squared_norm_sums - 2 * left @ right.T <= self._whole_budget
        )
        for earlier_block in range(self._block):
            if pair_mask.any():
                pair_mask &= (
                    self._lift(rows, earlier_block)[0]
                    @ self._lift(columns, earlier_block)[1].T
                    > self._budget
                )
        if pair_mask.any():
            yield _drop_empty_rows_and_columns(rows, columns, pair_mask)

    def _lift(
        self, indices: np.ndarray, block_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two augmented forms of the points whose dot products are the squared distances within the block."""
        points = self._blocks[indices, block_index].astype(np.float32)
        squared_norms = (points * points).sum(axis=1)
        ones = np.ones(len(points), np.float32)
        return np.column_stack([-2 * points, squared_norms, ones]), np.column_stack(
            [points, ones, squared_norms]
        )


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
) -> Pairs:
    """Drop the rows and columns that have no selected pair."""
    row_indices = np.flatnonzero(pair_mask.any(axis=1))
    column_indices = np.flatnonzero(pair_mask.any(axis=0))
    return (
        rows[row_indices],
        columns[column_indices],
        pair_mask[row_indices][:, column_indices],
    )
