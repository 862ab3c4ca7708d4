"""Byte-pair merging with a heap and a linked list, in O(n log n) for a pre-token of any length."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from typing import AnyStr


def merge_pairs(
    symbols: list[AnyStr | None], ranks: Mapping[AnyStr, int], sep: AnyStr
) -> int:
    """Merge the adjacent pair of lowest rank, leftmost first, until no pair has a rank.

    A pair's rank is that of ``left + sep + right``. Merges happen in place: the merged symbol
    replaces the left one, and the right one is set to None. Returns the number of merges.
    """
    size, get_rank = len(symbols), ranks.get
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 1))
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(symbols[left] + sep + symbols[left + 1])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_index[left]
        # Skip stale entries, where either symbol has been merged since the pair was pushed.
        if right >= end or next_index[right] != end or symbols[left] is None:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right], next_index[left], prev_index[end] = None, end, left
        num_merges += 1
        previous = prev_index[left]
        if (
            previous >= 0
            and (rank := get_rank(symbols[previous] + sep + merged)) is not None
        ):
            heappush(heap, (rank, previous, end))
        if end < size and (rank := get_rank(merged + sep + symbols[end])) is not None:
            heappush(heap, (rank, left, next_index[end]))
    return num_merges
