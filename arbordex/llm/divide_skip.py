"""T-occurrence search: find records that appear in at least T of a query's posting lists.

DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches") separates the L longest lists from the rest. A record in T lists must appear in at least
T - L of the short lists. A heap merge finds these candidates while skipping all other records, and
only the candidates are then looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np

from arbordex.llm.batches import offsets_to_row_indices

# Cost of a binary search relative to merging, as estimated in the paper.
_MU = 0.0085

# Callback that returns the first eligible record id at or after the given id.
NextCandidateFn = Callable[[int], int]


class InvertedIndex:
    """Inverted index over token sets, with record ids starting at 0."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._n_records = len(offsets) - 1
        _, self._lists, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._ends = np.cumsum(self._lengths)
        # Concatenated posting lists; each entry encodes both its list id and its record id.
        self._entries = np.sort(
            self._lists * self._n_records + offsets_to_row_indices(offsets)
        )
        self._records = memoryview(self._entries % max(self._n_records, 1))

    def search(
        self, query: int, min_overlap: int, next_candidate: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        """Yield (record id, shared token count) for eligible records with ids below `query`.

        Only records that share at least `min_overlap` tokens with the query record are included.
        """
        list_ids = self._lists[self._offsets[query] : self._offsets[query + 1]]
        list_ids = list_ids[self._lengths[list_ids] > 1]
        if len(list_ids) < min_overlap:
            return
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])
        long_base_keys = np.sort(long_lists) * self._n_records
        for record, count in self._merge_skip(
            short_lists, min_overlap - n_long, query, next_candidate
        ):
            probes = long_base_keys + record
            count += np.count_nonzero(
                self._entries[self._entries.searchsorted(probes)] == probes
            )
            if count >= min_overlap:
                yield record, int(count)

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        min_overlap: int,
        query: int,
        next_candidate: NextCandidateFn,
    ) -> Iterator[tuple[int, int]]:
        """Yield (record id, count) for eligible records in at least `min_overlap` of the lists.

        Every list must contain `query`, which acts as the sentinel that ends the scan.
        """
        records = self._records
        ends = self._ends[list_ids]
        pending_cursors = list(
            zip((ends - self._lengths[list_ids]).tolist(), ends.tolist())
        )
        heap: list[tuple[int, int, int]] = []
        target = 0
        while (target := next_candidate(target)) < query:
            while heap and heap[0][0] < target:
                pending_cursors.append(heapq.heappop(heap)[1:])
            for position, end in pending_cursors:
                position = bisect_left(records, target, position, end)
                if records[position] < query:
                    heapq.heappush(heap, (records[position], position, end))
            if len(heap) < min_overlap:
                return
            # Records below the `min_overlap`-th smallest list head cannot appear in enough lists.
            pending_cursors = [heapq.heappop(heap)[1:] for _ in range(min_overlap - 1)]
            if heap[0][0] > target:
                target = heap[0][0]
                continue
            while heap and heap[0][0] == target:
                pending_cursors.append(heapq.heappop(heap)[1:])
            yield target, len(pending_cursors)
            target += 1
