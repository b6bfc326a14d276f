"""Compute anchors and signatures for windows of words using recompression (Jeż, 2015).

Each round collapses every run of equal symbols into one symbol, classifies symbols as left or
right, and merges each adjacent left-right pair into one symbol. A symbol's id is a hash of its
components, and its side is a hash of its id and the round number. Ids are therefore consistent
across tasks without a shared dictionary.

Only a window's boundary symbols can merge with the surrounding context. Each round *pops* them, so
the interior is parsed identically wherever the same words occur. Once everything has been popped,
the window is represented by a few symbols that depend only on its words.
"""

from itertools import count

import numpy as np

from martloom.llm.arrays import combine_hashes, mix64, run_start_mask
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The top byte of an anchor id holds its size in bytes, capped at 255, so max() picks the largest.
_SIZE_SHIFT = np.uint64(56)


def _is_right_symbol(symbols: np.ndarray, level: int) -> np.ndarray:
    multiplier = mix64(np.array([level]))[0] | np.uint64(1)
    return (symbols * multiplier).view(np.int64) < 0


def _pair_symbols(is_right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair start indices and a mask of positions that start a next-round symbol."""
    is_start = np.ones(len(is_right), bool)
    is_start[1:] = is_right[:-1] | ~is_right[1:]
    return np.flatnonzero(~is_start) - 1, is_start


def _pack_size_and_hash(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.minimum(sizes, 255).astype(
        np.uint64
    ) << _SIZE_SHIFT | hashes >> np.uint64(8)


def compute_anchors(
    word_hashes: np.ndarray, sizes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return each window's anchor, the id of its largest symbol.

    Equal windows have equal anchors, as do most adjacent windows. Here a run keeps its symbol's id
    regardless of length, so it does not need to be popped and symbols grow much larger.
    """
    symbols = _pack_size_and_hash(word_hashes, sizes)
    low = window_starts
    high = window_starts + width - 1
    anchors = np.zeros(len(window_starts), np.uint64)
    windows = np.arange(len(window_starts))
    largest = anchors.copy()
    for level in count():
        if not len(windows):
            return anchors
        is_start = run_start_mask(symbols)
        run_ids = np.cumsum(is_start) - 1
        symbols = symbols[is_start]
        is_right = _is_right_symbol(symbols, level)
        pair_starts, is_start = _pair_symbols(is_right)
        merged_indices = np.cumsum(is_start) - 1

        low, high = run_ids[low], run_ids[high]
        np.maximum(largest, (symbols * is_right)[low], out=largest)
        np.maximum(largest, (symbols * ~is_right)[high], out=largest)
        low = low + is_right[low]
        high = high - ~is_right[high]
        anchors[windows] = largest
        active = np.flatnonzero(low <= high)
        windows = windows[active]
        largest = largest[active]
        low = merged_indices[low[active]]
        high = merged_indices[high[active]]

        left = symbols[pair_starts]
        right = symbols[pair_starts + 1]
        symbols[pair_starts] = _pack_size_and_hash(
            combine_hashes(left, right), (left >> _SIZE_SHIFT) + (right >> _SIZE_SHIFT)
        )
        symbols = symbols[is_start]


def compute_signatures(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return two digests per window, for the symbols popped from its front and from its back.

    Here a run's id includes its length. The popped symbols fully determine the window, so two
    windows are equal if and only if both digests match, barring hash collisions.
    """
    symbols, low, high = word_hashes, window_starts, window_starts + width - 1
    digests = np.zeros((2, len(window_starts)), np.uint64)
    windows, (front, back) = np.arange(len(window_starts)), digests

    def pop_boundaries(
        front_symbols: np.ndarray, back_symbols: np.ndarray, is_start: np.ndarray
    ) -> None:
        nonlocal windows, low, high
        front[windows] = combine_hashes(front[windows], front_symbols)
        back[windows] = combine_hashes(back[windows], back_symbols)
        active, merged_indices = np.flatnonzero(low <= high), np.cumsum(is_start) - 1
        windows, low, high = (
            windows[active],
            merged_indices[low[active]],
            merged_indices[high[active]],
        )

    for level in count():
        if not len(windows):
            return digests
        is_start = run_start_mask(symbols)
        run_ids, bounds = np.cumsum(is_start) - 1, np.append(
            np.flatnonzero(is_start), len(symbols)
        )
        inner_low = np.minimum(bounds[run_ids[low] + 1], high + 1)
        inner_high = np.maximum(bounds[run_ids[high]], low) - 1
        boundary_symbols = combine_hashes(
            symbols[low], inner_low - low
        ), combine_hashes(symbols[high], high - inner_high)
        low, high = inner_low, inner_high
        pop_boundaries(*boundary_symbols, is_start)
        symbols = combine_hashes(symbols[is_start], np.diff(bounds))

        is_right = _is_right_symbol(symbols, level)
        pair_starts, is_start = _pair_symbols(is_right)
        boundary_symbols = (symbols * is_right)[low], (symbols * ~is_right)[high]
        low, high = low + is_right[low], high - ~is_right[high]
        pop_boundaries(*boundary_symbols, is_start)
        symbols[pair_starts] = combine_hashes(
            symbols[pair_starts], symbols[pair_starts + 1]
        )
        symbols = symbols[is_start]
