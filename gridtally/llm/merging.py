"""Byte-pair encoding (BPE) merges for a single slice, and a cache that avoids recomputing repeated slices."""

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from gridtally.llm.arrays import Ragged, as_list

_CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 130


def merge_pairs(
    symbols: list[int | None], rules: dict[tuple[int, int], tuple[int, int]]
) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair in place, leftmost first, and return the number of merges.

    Symbols form a doubly linked list and candidate pairs are stored in a min-heap, so any slice takes O(n log n) time.
    The right symbol of a merged pair is set to ``None``. Stale heap entries are skipped when popped.
    """
    get_rule = rules.get
    heap = [
        (rule[0], left, rule)
        for left, rule in enumerate(map(get_rule, pairwise(symbols)))
        if rule
    ]
    heapify(heap)
    # One sentinel covers both ends, because the first symbol's predecessor is index -1.
    symbols.append(None)
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    num_merges = 0
    while heap:
        _, left, rule = heappop(heap)
        right = next_index[left]
        if get_rule((symbols[left], symbols[right])) is not rule:
            continue
        num_merges += 1
        symbols[right] = None
        merged = symbols[left] = rule[1]
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if rule := get_rule((merged, symbols[successor])):
            heappush(heap, (rule[0], left, rule))
        if rule := get_rule((symbols[prev_index[left]], merged)):
            heappush(heap, (rule[0], prev_index[left], rule))
    return num_merges


class SliceCache:
    """Memoizes the result of ``compute`` per slice. The cache is cleared once it exceeds a fixed size."""

    def __init__(self, compute: Callable[[list[bytes]], list]):
        self._compute = compute
        self._known: dict[bytes, object] = {}
        self._size = 0

    def lookup(self, slices: Ragged) -> tuple[list, np.ndarray]:
        """Return the results for the distinct slices, and each input slice's index into those results."""
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        encoded = slices.to_binary().dictionary_encode()
        distinct = as_list(encoded.dictionary)
        if misses := [key for key in distinct if key not in self._known]:
            self._known.update(zip(misses, self._compute(misses)))
            self._size += _BYTES_PER_ENTRY * len(misses) + 3 * sum(map(len, misses))
        return list(map(self._known.__getitem__, distinct)), encoded.indices.to_numpy()
