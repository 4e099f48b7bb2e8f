"""Find the sets that appear in at least T of a query's posting lists (DivideSkip; Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's cost ratio of a binary search probe to a heap operation. Determines how many lists are treated as long.
_PROBE_COST = 0.0085

NextCandidateFn = Callable[[int], int]


def merge_skip(
    lists: Sequence[Sequence[int]], threshold: int, seek: NextCandidateFn
) -> Iterator[tuple[int, int]]:
    """Yield ``(entry, count)`` for each candidate in at least ``threshold`` of the sorted, non-empty lists.

    ``seek`` returns the first candidate entry greater than or equal to its argument.
    """
    heap = [(entries[0], list_idx) for list_idx, entries in enumerate(lists)]
    heapify(heap)
    while len(heap) >= threshold:
        entry, popped = heap[0][0], []
        while heap and heap[0][0] == entry:
            popped.append(heappop(heap)[1])
        if len(popped) >= threshold:
            if seek(entry) == entry:
                yield entry, len(popped)
            target = entry + 1
        else:
            # Pop threshold - 1 lists in total. Entries below the new heap minimum cannot reach the threshold.
            popped += [heappop(heap)[1] for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        target = seek(target)
        for list_idx in popped:
            position = bisect_left(lists[list_idx], target)
            if position < len(lists[list_idx]):
                heappush(heap, (lists[list_idx][position], list_idx))


class InvertedIndex:
    """Inverted index over one block of sets. Set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``.

    Any set can be a query, but only ``indexed`` sets are returned as matches. All posting lists share one sorted
    array, with each posting encoded as ``token_id * num_sets + set_id``.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, indexed: np.ndarray):
        self._bounds = bounds
        self._list_keys = np.unique(tokens, return_inverse=True)[1] * len(indexed)
        set_ids = np.repeat(np.arange(len(indexed)), np.diff(bounds))
        self._postings = np.sort((self._list_keys + set_ids)[indexed[set_ids]])
        self._listed_sets = memoryview(self._postings % len(indexed))

    def search(
        self, query: int, id_range: range, threshold: int, seek: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for candidates in ``id_range`` with at least ``threshold`` query tokens."""
        keys = self._list_keys[self._bounds[query] : self._bounds[query + 1]]
        starts, ends = (
            np.searchsorted(self._postings, keys + limit)
            for limit in (id_range.start, id_range.stop)
        )
        lengths = ends - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < threshold:
            return
        long_count = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_keys = keys[longest_first[:long_count]]
        short = longest_first[long_count:]
        short_lists = [
            self._listed_sets[start:end]
            for start, end in zip(starts[short].tolist(), ends[short].tolist())
        ]
        for set_id, overlap in merge_skip(short_lists, threshold - long_count, seek):
            probes = long_keys + set_id
            nearest = self._postings.take(
                np.searchsorted(self._postings, probes), mode="clip"
            )
            overlap += np.count_nonzero(nearest == probes)
            if overlap >= threshold:
                yield set_id, overlap
