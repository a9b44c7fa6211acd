"""Solve the cutting stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so runtime depends on the bin capacity rather than the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

EPSILON = 1e-9
PIVOTS_PER_PRICING = 12
MAX_PRICING_ROUNDS = 1000
SMOOTHING = 0.9
ABSOLUTE_GAP_BINS = 0.5


def plan_patterns(
    demand: np.ndarray, gap: float = 1e-4, pricings: int = MAX_PRICING_ROUNDS
) -> Counter[Pattern]:
    """Return the usage count of each pattern, providing exactly ``demand[size]`` slots of each size.

    A pattern lists sizes, in descending order, that fit in a bin of capacity ``len(demand) - 1``. The LP
    relaxation is solved until it is within ``gap`` of optimal, for at most ``pricings`` pricing rounds. The
    solution is then rounded down, and the remaining demand is packed greedily.
    """
    sizes = np.flatnonzero(demand)
    plan = Counter()
    remaining = demand.copy()
    if len(sizes):
        for counts, usage in zip(
            *solve_relaxation(sizes, demand[sizes], len(demand) - 1, gap, pricings)
        ):
            nonzero = np.flatnonzero(counts)
            _apply_pattern(
                plan,
                remaining,
                tuple(np.repeat(sizes[nonzero], counts[nonzero])[::-1].tolist()),
                int(usage + EPSILON),
            )
    while remaining.any():
        _apply_pattern(
            plan, remaining, _build_greedy_pattern(remaining), int(remaining.max())
        )
    return plan


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float,
    pricings: int = MAX_PRICING_ROUNDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (rows of counts by size) and the fractional usage that meets demand with the fewest bins.

    Uses the revised simplex method. Every iteration satisfies demand exactly, so stopping early is safe.
    """
    patterns, basis_inverse, usage = _build_initial_basis(sizes, demand, capacity)
    # Feasible duals, which value no pattern above one bin, give a lower bound (Farley, 1990).
    best_duals = sizes / capacity
    for _ in range(pricings):
        duals = basis_inverse.sum(axis=0)
        # Simplex duals oscillate. Smoothing toward the best feasible duals yields fuller patterns (Wentges, 1997).
        for trial_duals in (SMOOTHING * best_duals + (1 - SMOOTHING) * duals, duals):
            candidates = solve_pricing_knapsack(sizes, trial_duals, capacity)
            best_duals = max(
                best_duals,
                trial_duals / _matvec(candidates, trial_duals).max(),
                key=demand.dot,
            )
            candidate_values = _matvec(candidates, duals)
            if candidate_values.max() > 1 + EPSILON:
                break
        if usage.sum() <= (1 + gap) * (demand @ best_duals) + ABSOLUTE_GAP_BINS:
            break
        for _ in range(PIVOTS_PER_PRICING):
            entering = candidate_values.argmax()
            if candidate_values[entering] <= 1 + EPSILON:
                break
            nonzero = np.flatnonzero(candidates[entering])
            leaving = _pivot(
                basis_inverse,
                usage,
                _matvec(basis_inverse[:, nonzero], candidates[entering, nonzero]),
            )
            patterns[leaving] = candidates[entering]
            candidate_values -= (candidate_values[entering] - 1) * _matvec(
                candidates, basis_inverse[leaving]
            )
    return patterns, usage


def solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size via unbounded knapsack. ``sizes`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if num_fitting:
            candidate_values = (
                best_value[free_space - sizes[:num_fitting]] + duals[:num_fitting]
            )
            if candidate_values[item := candidate_values.argmax()] > 0:
                best_value[free_space], last_item[free_space] = (
                    candidate_values[item],
                    item,
                )

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        patterns[unfilled, items] += 1
        free_space[unfilled] -= sizes[items]
    return patterns


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a greedy basis, its inverse and its usage. Each pattern exhausts one size, which later patterns exclude."""
    patterns = np.eye(len(sizes), dtype=np.int64)
    basis_inverse = np.eye(len(sizes))
    usage = demand.astype(float)
    remaining_sizes = dict(reversed(list(enumerate(sizes.tolist()))))
    while remaining_sizes:
        pattern = np.zeros(len(sizes))
        free_space = capacity
        for item, size in remaining_sizes.items():
            if size <= free_space:
                pattern[item], free_space = divmod(free_space, size)
        leaving = _pivot(basis_inverse, usage, pattern)
        patterns[leaving] = pattern
        del remaining_sizes[leaving]
    return patterns, basis_inverse, usage


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    # Unlike ``@``, this starts no BLAS threads, which can spin for minutes under CPU contention.
    return np.einsum("ij,j->i", matrix, vector)


def _pivot(basis_inverse: np.ndarray, usage: np.ndarray, direction: np.ndarray) -> int:
    """Pivot in place and return the leaving index. ``direction`` is the entering pattern in basis coordinates."""
    eligible_rows = np.flatnonzero(direction > 1e-7)
    leaving = eligible_rows[
        ((usage[eligible_rows] + EPSILON) / direction[eligible_rows]).argmin()
    ]
    step = usage[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > EPSILON**1.5)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(usage - step * direction, 0, out=usage)
    basis_inverse[leaving], usage[leaving] = pivot_row, step
    return leaving


def _build_greedy_pattern(remaining: np.ndarray) -> Pattern:
    pattern, free_space = [], len(remaining) - 1
    for size in np.flatnonzero(remaining)[::-1].tolist():
        if size <= free_space:
            count = min(int(remaining[size]), free_space // size)
            pattern += [size] * count
            free_space -= size * count
    return tuple(pattern)


def _apply_pattern(
    plan: Counter[Pattern], remaining: np.ndarray, pattern: Pattern, max_usage: int
) -> None:
    """Add ``pattern`` to the plan up to ``max_usage`` times, limited by and deducted from the remaining demand."""
    sizes, counts = np.unique(pattern, return_counts=True)
    if usage := min(max_usage, int((remaining[sizes] // counts).min())):
        plan[pattern] += usage
        remaining[sizes] -= usage * counts
