"""Cutting stock by column generation: fill bins of one size with few gaps.

The linear program chooses how often each pattern of item sizes is used so
that all items are covered by the fewest bins.  Its columns are made on
demand: a knapsack over the program's prices finds the best new pattern.
Only the number of items per size enters, so the work doesn't depend on how
many items there are.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack's value and how often each size is taken."""
    value = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fitting = np.searchsorted(sizes, room, side="right")
        if fitting:
            worth = value[room - sizes[:fitting]] + prices[:fitting]
            best = int(worth.argmax())
            if worth[best] > value[room] + 1e-12:
                value[room], taken[room] = worth[best], best
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(value[capacity]), pattern


def relaxed_plan(counts: np.ndarray, sizes: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and their fractional uses, within ``gap`` of the optimum."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(patterns))
    uses = inverse @ counts
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + gap:  # total / value bounds the optimum from below
            return patterns, uses
        change = inverse @ pattern
        rising = change > 1e-9
        ratios = np.where(rising, uses / np.where(rising, change, 1), np.inf)
        out = int(ratios.argmin())
        uses = np.maximum(uses - ratios[out] * change, 0)
        uses[out] = ratios[out]
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def plan_bins(counts: dict[int, int], capacity: int, gap: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """Pairs (times, {size: items per bin}) that hold every item exactly once.

    Whole uses of each pattern are taken as they are; the few items left over
    fill further bins, largest first.
    """
    sizes = np.array(sorted(size for size, n in counts.items() if n), np.int64)
    if not len(sizes):
        return []
    left = np.array([counts[size] for size in sizes.tolist()], np.int64)
    patterns, uses = relaxed_plan(left.astype(float), sizes, capacity, gap)
    plan = []
    for column, times in zip(patterns.T.astype(np.int64), np.floor(uses + 1e-9).astype(np.int64)):
        used = column > 0
        times = min(int(times), int((left[used] // column[used]).min()))
        if times:
            left -= times * column
            plan.append((times, column))
    while left.any():
        room, column = capacity, np.zeros(len(sizes), np.int64)
        for k in range(len(sizes) - 1, -1, -1):
            column[k] = min(left[k], room // sizes[k])
            room -= column[k] * sizes[k]
        used = column > 0
        times = int((left[used] // column[used]).min())
        left -= times * column
        plan.append((times, column))
    return [(times, {int(s): int(n) for s, n in zip(sizes, column) if n}) for times, column in plan]
