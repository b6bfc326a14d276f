"""Distributed merge sort of byte strings that tracks longest common prefixes (LCPs).

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Each task
sorts a chunk and range-partitions it by shared splitters. Runs are front-coded for the shuffle:
each string is stored as its LCP length with the previous string plus the remaining suffix. The
reducer merges its runs with an LCP-aware loser tree, which also produces the LCP array.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence

import zstandard
from pyspark import Broadcast

from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

SortedRun = Iterator[tuple[bytes, int]]


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length, assuming without checking that the first ``known`` bytes match."""
    end, step = min(len(first), len(second)), 16
    while known < end:
        stop = min(known + step, end)
        if diff_bits := int.from_bytes(first[known:stop]) ^ int.from_bytes(
            second[known:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        known, step = stop, step * 16
    return end


def encode_run(strings: Sequence[bytes]) -> bytes:
    """Front-code and compress a sorted run: string count, LCP and suffix lengths, then suffixes."""
    lengths = array("I", [len(strings)])
    suffixes = []
    previous = b""
    for string in strings:
        lcp = common_prefix(previous, string)
        lengths.extend((lcp, len(string) - lcp))
        suffixes.append(string[lcp:])
        previous = string
    return zstandard.compress(b"".join([lengths.tobytes(), *suffixes]), 1)


def decode_run(parcel: bytes) -> SortedRun:
    """Decode a front-coded run, yielding each string with its LCP length."""
    data = zstandard.decompress(parcel)
    position = 4 + 8 * array("I", data[:4])[0]
    lengths = array("I", data[4:position])
    string = b""
    for lcp, suffix_length in zip(lengths[::2], lengths[1::2], strict=True):
        string = string[:lcp] + data[position : position + suffix_length]
        position += suffix_length
        yield string, lcp


def merge_runs(runs: Sequence[SortedRun]) -> SortedRun:
    """Merge sorted runs with an LCP loser tree (Bingmann, Eberle and Sanders, 2017).

    Each node stores the losing run and the LCP of its string with the winning string. Along the
    path of the last output, the stored LCPs and the incoming string's LCP are all relative to that
    output. The string with the longer LCP sorts first, so bytes are compared only on a tie, and
    only after the known prefix. An exhausted run has an LCP of -1 and loses to all others.
    """
    n_runs, sentinel = len(runs), (None, -1)
    heads: list[bytes | None] = [None] * n_runs
    losers: list[int | None] = [None] * n_runs
    lcps = [0] * n_runs

    def advance(run: int) -> tuple[int, int]:
        heads[run], lcp = next(runs[run], sentinel)
        node = n_runs + run
        while node := node // 2:
            other_run, other_lcp = losers[node], lcps[node]
            if other_run is None:
                losers[node], lcps[node] = run, lcp
                break
            if lcp < other_lcp:
                losers[node], lcps[node], run, lcp = run, lcp, other_run, other_lcp
            elif lcp == other_lcp >= 0:
                head, other_head = heads[run], heads[other_run]
                lcps[node] = prefix_length = common_prefix(head, other_head, lcp)
                if (
                    other_head[prefix_length : prefix_length + 1]
                    < head[prefix_length : prefix_length + 1]
                ):
                    losers[node], run = run, other_run
        return run, lcp

    # Initialize the tree: each run stops at the first empty node, and the last reaches the root.
    winner, lcp = sentinel
    for run in range(n_runs):
        winner, lcp = advance(run)
    while lcp >= 0:
        yield heads[winner], lcp
        winner, lcp = advance(winner)


class SortedRunPartitioner:
    """Range-partitions ascending strings into front-coded runs and merges the received runs."""

    def __init__(self, splitters: Broadcast):
        self.buckets = len(splitters.value) + 1
        self._splitters = splitters

    def pack(
        self, records: Iterable[tuple], stride: int
    ) -> Iterator[tuple[int, bytes]]:
        strings = [record[0] for record in records]
        splitters = self._splitters.value[stride - 1 :: stride]
        start = 0
        while start < len(strings):
            partition_id = bisect_right(splitters, strings[start])
            is_last = partition_id == len(splitters)
            stop = (
                len(strings)
                if is_last
                else bisect_left(strings, splitters[partition_id], start)
            )
            yield partition_id, encode_run(strings[start:stop])
            start = stop

    def combine(self, payloads: list[bytes]) -> SortedRun:
        return merge_runs([decode_run(payload) for payload in payloads])
