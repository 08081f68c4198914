"""Bin packing plans built from a histogram of piece lengths, using linear grouping.

The planner never handles individual pieces. Sequences with the same piece lengths are stored as one layout
with a count, so the cost depends on the capacity and the number of groups, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# The LP solver stops once the solution is provably within this gap of the optimum.
_OPTIMALITY_GAP = 1e-4


class PackingLayout(NamedTuple):
    """A layout shared by `count` sequences. `slots` lists its (length, number of pieces) pairs in order."""

    count: int
    slots: tuple[tuple[int, int], ...]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, small_share: float, groups: int
) -> list[PackingLayout]:
    """Return layouts that place every piece in the length histogram exactly once.

    Pieces longer than `small_share` of the capacity are sorted by length, split into `groups` equal-count
    groups and rounded up to their group's maximum length. The LP relaxation is solved for these few sizes,
    and the actual lengths are substituted into the resulting configurations. Small pieces, and large pieces
    left over from rounding the fractional solution, are then packed with best-fit decreasing.
    """
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if length > small_share * capacity
    }
    queues_by_size = _group_by_rounded_size(large_pieces, groups)
    sizes = np.array(list(queues_by_size), np.int64)
    queues = list(queues_by_size.values())
    demands = np.array([sum(count for _, count in queue) for queue in queues], np.int64)

    layouts = []
    for configuration, count in _solve_fractional_packing(sizes, demands, capacity):
        layouts += _fill_configuration(
            [queues[i] for i in np.repeat(np.arange(len(sizes)), configuration)], count
        )
    unassigned = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_pieces
        }
    )
    for queue in queues:
        unassigned.update(dict(queue))
    return _pack_best_fit(layouts, unassigned, capacity)


def _pop_pieces(queue: deque, limit: int) -> list[tuple[int, int]]:
    """Pop up to `limit` pieces from the front of a queue of (length, count) pairs."""
    popped = []
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        popped.append((length, min(count, limit)))
        limit -= popped[-1][1]
    return popped


def _group_by_rounded_size(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque]:
    """Map each rounded size to a queue of (length, count), longest first. Groups that round to the same size are merged."""
    queue = deque(sorted(histogram.items(), reverse=True))
    group_size = -(-sum(histogram.values()) // groups)
    counts_by_size = defaultdict(Counter)
    while group := _pop_pieces(queue, group_size):
        counts_by_size[group[0][0]].update(dict(group))
    return {
        rounded_size: deque(counts.items())
        for rounded_size, counts in counts_by_size.items()
    }


def _solve_fractional_packing(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the LP relaxation and yield each configuration (pieces per size) with its rounded sequence count.

    Uses the simplex method with column generation: given the dual prices of the sizes, finding an improving
    configuration is a knapsack problem.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    # Perturb the demands to prevent cycling among degenerate bases.
    solution = basis_inv @ (
        demands + np.random.default_rng(0).uniform(1e-4, 2e-4, len(sizes))
    )
    while True:
        duals = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        if (candidates @ duals).max() <= 1 + _OPTIMALITY_GAP:
            break
        while (values := candidates @ duals).max() > 1 + _OPTIMALITY_GAP:
            entering = candidates[values.argmax()]
            direction = basis_inv @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (solution[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution -= step * direction
            duals -= (values.max() - 1) * pivot_row
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )

    remaining = demands.copy()
    for configuration, fractional_count in zip(basis, solution):
        used = configuration > 0
        if (
            count := min(
                int(fractional_count + 0.5),
                int((remaining[used] // configuration[used]).min()),
            )
        ) > 0:
            remaining -= count * configuration
            yield configuration, count


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration that contains at least one piece of that size."""
    min_size = sizes.min()
    best_value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity - min_size + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + duals, 0)
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        choice[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(choice[capacities] >= 0)):
        chosen = choice[capacities[active]]
        configurations[active, chosen] += 1
        capacities[active] -= sizes[chosen]
    return configurations


def _fill_configuration(queues: list[deque], count: int) -> list[PackingLayout]:
    """Build layouts for `count` sequences, popping one piece per sequence from each queue."""
    layouts = [PackingLayout(count, ())]
    for queue in queues:
        layouts = [
            PackingLayout(n_popped, (*layout.slots, (length, 1)))
            for layout in layouts
            for length, n_popped in _pop_pieces(queue, layout.count)
        ]
    return layouts


def _pack_best_fit(
    layouts: list[PackingLayout], histogram: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Pack with best-fit decreasing: add each piece, longest first, to the fullest sequence it fits, or to a new one."""

    def free_space(layout: PackingLayout) -> int:
        return capacity - sum(length * repeats for length, repeats in layout.slots)

    by_free_space = sorted((free_space(layout), layout) for layout in layouts)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(by_free_space, (length,))
            free, layout = (
                by_free_space.pop(best_index)
                if best_index < len(by_free_space)
                else (capacity, PackingLayout(remaining, ()))
            )
            repeats = min(free // length, remaining)
            n_filled = min(layout.count, remaining // repeats)
            insort(
                by_free_space,
                (
                    free - repeats * length,
                    PackingLayout(n_filled, (*layout.slots, (length, repeats))),
                ),
            )
            if layout.slots and n_filled < layout.count:
                insort(
                    by_free_space,
                    (free, PackingLayout(layout.count - n_filled, layout.slots)),
                )
            remaining -= n_filled * repeats
    return [layout for _, layout in by_free_space]
