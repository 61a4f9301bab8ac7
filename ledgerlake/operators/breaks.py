"""Lasting changes of level in a series, found on the ranks of its values."""

from __future__ import annotations

import numpy as np

# What a cut costs, in mean squared deviations of the ranks times the logarithm of the length.
CUT_COST = 3.0


def centred_ranks(values: np.ndarray) -> np.ndarray:
    """Twice the distance of each value's rank from the mean rank; equal values share their mean rank."""
    _, at, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (2 * np.cumsum(counts) - counts + 1 - (len(values) + 1))[at]


def level_starts(values: np.ndarray) -> list[int]:
    """Where the stretches of a series begin that have the lowest squared deviations plus cost of cuts.

    Of equally good ways the one with the fewest cuts counts, then the one whose first
    different cut is earlier.  The best rest of the series is found from its end, one
    month at a time.
    """
    n = len(values)
    ranks = centred_ranks(values)
    sums, squares = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (ranks, ranks ** 2))
    cost = CUT_COST * squares[n] / n * np.log(n)
    alike = 1e-9 * (1 + squares[n])
    best, cuts, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n], cuts[n] = -cost, -1
    for i in range(n - 1, -1, -1):
        total = squares[i + 1:] - squares[i] - (sums[i + 1:] - sums[i]) ** 2 / np.arange(1, n - i + 1) + cost + best[i + 1:]
        near = np.flatnonzero(total <= total.min() + alike)
        end = near[np.argmin(cuts[i + 1 + near])] + i + 1
        best[i], cuts[i], ends[i] = total[end - i - 1], cuts[end] + 1, end
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts
