"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

The input is a histogram of item sizes, so the cost depends on bin capacity, not corpus size. A
*pattern* gives the number of items of each size in one bin. The linear program minimizes the bin
count; its dual prices define a knapsack pricing subproblem that generates new patterns.
"""

from collections.abc import Iterator, Mapping

import numpy as np

_EPSILON = 1e-9
# Every basis is feasible, so stopping a stalled solve early only adds padding.
_PRICINGS_PER_SIZE = 20
_PIVOTS_PER_PRICING = 8


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern containing it. ``sizes`` must be ascending."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for cap in range(sizes[0], capacity + 1):
        candidates = (
            values[cap - sizes[: num_fitting[cap]]] + prices[: num_fitting[cap]]
        )
        item = candidates.argmax()
        if candidates[item] > 0:
            values[cap], patterns[cap] = candidates[item], patterns[cap - sizes[item]]
            patterns[cap, item] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional bin counts, within the relative optimality ``gap``.

    Uses the revised simplex method, with single-size patterns as the initial basis.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demand to prevent cycling on degenerate solutions.
    counts = basis_inv @ (
        demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    lower_bound = sizes @ demand / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        prices = basis_inv.sum(axis=0)
        columns = find_best_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, prices @ demand / (columns @ prices).max())
        if prices @ demand <= lower_bound * (1 + gap + _EPSILON):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            pattern_values = columns @ basis_inv.sum(axis=0)
            if pattern_values.max() <= 1 + _EPSILON:
                break
            entering = columns[pattern_values.argmax()]
            direction = basis_inv @ entering
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[(counts[eligible] / direction[eligible]).argmin()]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = counts[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            counts -= direction * step
            patterns[leaving], basis_inv[leaving], counts[leaving] = (
                entering,
                pivot_row,
                step,
            )
    return patterns.astype(np.int64), basis_inv @ demand


def _fill_largest_first(
    sizes: np.ndarray, remaining: np.ndarray, free_space: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    for item in np.flatnonzero(remaining)[::-1]:
        pattern[item] = min(remaining[item], free_space // sizes[item])
        free_space -= pattern[item] * sizes[item]
    return pattern


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int, gap: float = 0.001
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield ``({size: count}, num_bins)`` pairs that pack exactly the items in ``histogram``.

    The LP solution is rounded down. The remaining items, less than one bin per size, are packed
    greedily, largest first.
    """
    if not histogram:
        return
    sizes = np.array(sorted(histogram))
    remaining = np.array([histogram[size] for size in sizes])
    patterns, counts = solve_lp_relaxation(sizes, remaining, capacity, gap)
    rounded = zip(patterns, np.floor(counts + 1e-6), strict=True)
    while remaining.any():
        pattern, max_bins = next(rounded, None) or (
            _fill_largest_first(sizes, remaining, capacity),
            np.inf,
        )
        nonzero = np.flatnonzero(pattern)
        num_bins = int(min(max_bins, (remaining[nonzero] // pattern[nonzero]).min()))
        if num_bins > 0:
            remaining = remaining - num_bins * pattern
            yield dict(
                zip(sizes[nonzero].tolist(), pattern[nonzero].tolist(), strict=True)
            ), num_bins
