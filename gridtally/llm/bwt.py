"""Compute Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting their suffixes.

The merge refines an interleave of the shards one symbol at a time (Holt and McMillan, 2014). As in the Gap
algorithm (Egidi and Manzini, 2017), the pass in which two adjacent rows diverge gives the length of their longest
common prefix (LCP), and rows whose position is final are skipped in later passes.

A symbol is a byte plus 1. Every string ends in a 0 terminator that compares unequal to every symbol, including
other terminators.
"""

from dataclasses import dataclass

import numpy as np

from gridtally.llm.arrays import Ragged, lengths_to_bounds, run_start_mask

# Symbols per shard. At this size, three ranks and a position fit into one 64-bit sort key.
SHARD_SYMBOLS = (1 << 15) - 1


@dataclass(frozen=True)
class BwtResult:
    """The suffix array and the symbol preceding each suffix."""

    suffixes: np.ndarray
    symbols: np.ndarray


def encode_with_terminators(strings: Ragged) -> Ragged:
    """Convert byte strings to symbols and append a terminator to each."""
    symbols = np.insert(strings.values + np.uint16(1), strings.bounds[1:], 0)
    return Ragged(symbols, lengths_to_bounds(strings.lengths + 1))


def compute_bwt(text: np.ndarray) -> BwtResult:
    """Compute the BWT of one shard's terminated strings by sorting tied suffixes on progressively longer prefixes."""
    is_terminator = text == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, text + is_terminator.sum()
    )
    suffixes = np.arange(len(text))
    tied_rows = np.arange(len(text))
    position_bits, depth = len(text).bit_length(), 1
    while len(tied_rows):
        starts = suffixes[tied_rows]
        rank_bits = int(ranks.max() | 1).bit_length()
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks[starts]
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | ranks.take(starts + i * depth, mode="clip")
        keys = np.sort(keys << position_bits | starts)
        starts = keys & ((1 << position_bits) - 1)
        is_group_start = run_start_mask(keys >> position_bits)
        suffixes[tied_rows] = starts
        ranks[starts] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows[~_is_singleton(is_group_start)]
        depth = depth * ranks_per_key
    return BwtResult(suffixes, text[suffixes - 1])


def merge_bwts(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs so that their suffixes are sorted by their first ``depth`` symbols.

    Only the BWT symbols are read. Returns the row indices, numbered consecutively across shards, and each row's
    LCP length with the previous row, capped at ``depth``.
    """
    symbols = np.concatenate(shards)
    # The last-to-first (LF) mapping within each shard: the row of the suffix that is one symbol longer.
    lf_mapping = np.empty(len(symbols), np.int32)
    for shard_offset, shard in zip(
        lengths_to_bounds([len(shard) for shard in shards]), shards
    ):
        lf_mapping[shard_offset + np.argsort(shard, kind="stable")] = np.arange(
            shard_offset, shard_offset + len(shard)
        )

    symbol_order = np.argsort(symbols, kind="stable")
    rows = lf_mapping[symbol_order]
    is_group_start = run_start_mask(symbols[symbol_order]) | (
        symbols[symbol_order] == 0
    )
    interleave = rows.copy()
    lcp = np.where(is_group_start, 0, depth).astype(np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    is_tied = np.ones(len(symbols), bool)
    for prefix_length in range(1, depth):
        group_ids = np.cumsum(is_group_start, dtype=np.int32)
        is_resolved = _is_singleton(is_group_start)
        is_tied[rows[is_resolved]] = False
        unresolved = np.flatnonzero(~is_resolved)
        if not len(unresolved):
            break
        positions = positions[unresolved]
        is_group_start = is_group_start[unresolved]
        # Stable-sorting the ordered rows by BWT symbol sorts the extended suffixes one symbol deeper.
        source_indices = np.flatnonzero(is_tied.take(lf_mapping.take(rows)))
        source_indices = source_indices[
            np.argsort(symbols.take(rows[source_indices]), kind="stable")
        ]
        rows = lf_mapping.take(rows[source_indices])
        is_new_boundary = run_start_mask(group_ids[source_indices]) & ~is_group_start
        interleave[positions], lcp[positions[is_new_boundary]] = rows, prefix_length
        is_group_start |= is_new_boundary
    return interleave, lcp


def find_repeated_intervals(
    strings: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find all occurrences of repeated ``length``-byte substrings, grouped into intervals of identical substrings.

    Returns each occurrence's string index and offset within that string, and the start index of each interval.
    """
    text = encode_with_terminators(strings)
    shards = [
        (text.bounds[row_slice.start], compute_bwt(shard.values))
        for row_slice, shard in text.chunks(SHARD_SYMBOLS)
    ]
    interleave, lcp = merge_bwts([shard.symbols for _, shard in shards], length)
    is_group_start = lcp < length
    repeated_rows = np.flatnonzero(~_is_singleton(is_group_start))
    starts = np.concatenate(
        [shard_offset + shard.suffixes for shard_offset, shard in shards]
    )[interleave[repeated_rows]]
    string_indices = np.searchsorted(text.bounds, starts, "right") - 1
    return (
        string_indices,
        starts - text.bounds[string_indices],
        np.flatnonzero(is_group_start[repeated_rows]),
    )


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)
