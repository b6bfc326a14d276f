"""T-occurrence search over one shard of sets using DivideSkip (Li, Lu and Lu, 2008).

A set that meets the similarity threshold appears in at least T of the query's posting lists. The
lists are split into long and short. The short lists are merged with a heap, skipping sets that
can't reach T even if they appear in every long list. Only the remaining candidates are looked up
in the long lists, by binary search.

Copied passages produce many identical lists, so lists are deduplicated and weighted by their count.
The merge also skips sets already connected to the query, so a group of near duplicates needs one
edge per member instead of one per pair. A query just below the threshold for such a group has no
short lists; in that case candidates are also pruned with a parity bitmap filter (Sandes, Teodoro
and Melo, 2020). Neither optimization changes the resulting groups.
"""

import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np

from martloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
)
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Cost of probing a long list relative to merging a short one. Determines the long/short split.
_PROBE_COST = 0.02
# The bitmap filter pays off once the short lists exceed this many entries per candidate.
_DENSE_LISTS = 2


class ShardIndex:
    """Inverted index that tracks groups of similar sets. Set ids follow the input order."""

    def __init__(
        self, sizes: np.ndarray, elements: np.ndarray, groups: np.ndarray, percent: int
    ):
        self._sizes = sizes
        self._groups = groups.copy()
        self._percent = percent
        self._elements = elements
        order = np.argsort(elements)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
        bounds = find_run_bounds(elements[order])
        is_shared = np.diff(bounds) > 1
        list_hashes = np.add.reduceat(mix64(set_ids), bounds[:-1])[is_shared]
        _, unique_idx, self._weights = np.unique(
            list_hashes, return_index=True, return_counts=True
        )
        self._lengths = np.diff(bounds)[is_shared][unique_idx]
        postings = set_ids[
            concat_ranges(bounds[:-1][is_shared][unique_idx], self._lengths)
        ]
        list_ids = np.repeat(np.arange(len(unique_idx)), self._lengths)
        # Store all posting lists in one sorted array, encoded as list_id * num_sets + set_id.
        self._entries = np.sort(list_ids * len(sizes) + postings)
        self._lists = list_ids[np.argsort(postings)]
        self._offsets = lengths_to_offsets(np.bincount(postings, minlength=len(sizes)))
        self._shared = np.bincount(postings, self._weights[list_ids], len(sizes))

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        """Per-set parity bitmaps, whose Hamming distance is at most the symmetric difference size."""
        num_words = math.ceil(self._sizes.mean() / 4)
        bitmaps = np.zeros((len(self._sizes), num_words), np.uint64)
        hashes = mix64(self._elements)
        indices = (
            np.repeat(np.arange(len(bitmaps)), self._sizes),
            (hashes >> 6) % num_words,
        )
        np.bitwise_xor.at(bitmaps, indices, np.uint64(1) << (hashes & 63))
        return bitmaps

    def _most_shared(self, query: int, candidates: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query]
        ).sum(1, np.int64)
        return (self._sizes[candidates] + self._sizes[query] - distances) // 2

    def _divide(
        self, list_ids: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split posting lists into long and short. ``list_ids`` must be ordered longest first."""
        max_long_weight = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        split = np.searchsorted(
            np.cumsum(self._weights[list_ids]), max_long_weight, side="right"
        )
        return list_ids[:split], list_ids[split:]

    def _probe(self, list_ids: np.ndarray, set_id: int) -> np.ndarray:
        """Return the first id >= ``set_id`` in each posting list. Every list must contain one."""
        bases = list_ids * len(self._sizes)
        return self._entries[np.searchsorted(self._entries, bases + set_id)] - bases

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, weight)`` for candidates whose total list weight reaches ``threshold``."""
        entries = memoryview(self._entries)
        candidates = memoryview(candidates)
        columns = (
            self._probe(list_ids, candidates[0]),
            self._weights[list_ids],
            list_ids * len(self._sizes),
        )
        heap = list(zip(*(column.tolist() for column in columns), strict=True))
        heapify(heap)
        while True:
            popped, weight = [], 0
            while heap and (weight < threshold or heap[0][0] == popped[0][0]):
                popped.append(heappop(heap))
                weight += popped[-1][1]
            # No set before the last one popped can reach the threshold.
            target = popped[-1][0]
            pos = bisect_left(candidates, target)
            if pos < len(candidates) and candidates[pos] == target == popped[0][0]:
                yield target, weight
                pos += 1
            if pos == len(candidates):
                return
            for _, list_weight, base in popped:
                head = entries[bisect_left(entries, base + candidates[pos])] - base
                heappush(heap, (head, list_weight, base))

    def links(self, query: int, among: int | None = None) -> Iterator[int]:
        """Yield one earlier set similar to ``query`` from each other group that contains one.

        Groups are merged as matches are found. If given, only the first ``among`` sets are searched.
        """
        stop = query if among is None else min(among, query)
        list_ids = self._lists[self._offsets[query] : self._offsets[query + 1]]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        scaled_size_sums = self._percent * (self._sizes[:stop] + self._sizes[query])
        min_overlap = -(-scaled_size_sums // (100 + self._percent))
        is_candidate = (
            np.minimum(self._shared[:stop], self._shared[query]) >= min_overlap
        )
        groups, bitmap_filtered = self._groups, False
        while len(
            candidates := np.flatnonzero(
                is_candidate & (groups[:stop] != groups[query])
            )
        ):
            threshold = int(min_overlap[candidates].min())
            long_lists, short_lists = self._divide(list_ids, threshold)
            if not bitmap_filtered and self._lengths[
                short_lists
            ].sum() > _DENSE_LISTS * len(candidates):
                is_candidate[candidates] = (
                    self._most_shared(query, candidates) >= min_overlap[candidates]
                )
                bitmap_filtered = True
                continue
            long_weights = self._weights[long_lists]
            for set_id, weight in self._merge_skip(
                short_lists, threshold - long_weights.sum(), candidates
            ):
                if (
                    weight
                    + long_weights[self._probe(long_lists, set_id) == set_id].sum()
                    >= min_overlap[set_id]
                ):
                    break
            else:
                return
            yield set_id
            groups[groups == groups[query]] = groups[set_id]
            is_candidate[:set_id] = False

    def connect(self) -> np.ndarray:
        """Query every set in order and return each set's final group id."""
        for query in range(len(self._sizes)):
            deque(self.links(query), maxlen=0)
        return self._groups
