"""Plan sequence packing from a histogram of piece lengths.

A *configuration* specifies how many pieces of each size class go into one sequence. The configuration linear program
(LP) minimizes the number of sequences needed to cover the histogram. It is solved by multiplicative weights (Young,
SODA 1995): under-covered classes get higher relative prices, and a knapsack solver finds the most valuable
configuration at those prices. The fractional solution is then rounded to whole sequences of actual lengths.

The running time depends on the capacity, not on the number of pieces.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

# Maximum number of size classes that lengths are quantized into for the LP.
GRID_SIZE = 128
# Number of times the solver covers the histogram, and the rate at which a class's price decays each time it is covered.
COVERING_ROUNDS = 24
LEARNING_RATE = 0.1
# Cap on the fraction of a length's pieces used per allocation, so that exact fits stay available until the end.
MAX_ALLOCATION_FRACTION = 1 / 8

Configuration = tuple[int, ...]


class PackingPattern(NamedTuple):
    """The piece `lengths` packed into one sequence, and the number of `sequences` with that layout."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece exactly once. `histogram` maps lengths up to `capacity` to piece counts."""
    inventory = _PieceInventory(histogram, capacity)
    grid_size = min(GRID_SIZE, capacity)
    size_classes = np.maximum(
        np.rint(np.arange(capacity + 1) * grid_size / capacity), 1
    ).astype(int)
    usage = solve_configuration_program(
        np.bincount(size_classes, inventory.counts, grid_size + 1)
    )

    pending = 0.0
    for configuration in sorted(usage, reverse=True):
        pending += usage[configuration]
        slots = [np.flatnonzero(size_classes == size) for size in configuration]
        while pending >= 1 and (allocated := inventory.draw(slots, int(pending))):
            pending -= allocated
        pending %= 1
    while inventory.counts.any():
        inventory.draw([np.flatnonzero(inventory.counts)[-1:]], inventory.counts.sum())
    return [
        PackingPattern(lengths, int(sequences))
        for lengths, sequences in inventory.drawn.items()
    ]


def solve_configuration_program(demand: np.ndarray) -> Counter[Configuration]:
    """Return the fractional count of each configuration needed to cover `demand[size]` pieces of each size.

    The capacity is the last index of `demand`. Initial prices are proportional to size, as in a zero-waste packing.
    """
    sizes = np.arange(len(demand))
    has_demand = demand > 0
    total_coverage = np.where(has_demand, 0.0, COVERING_ROUNDS)
    usage = Counter()
    while (under_covered := total_coverage < COVERING_ROUNDS).any():
        configuration = find_best_configuration(
            sizes * under_covered * np.exp(-LEARNING_RATE * total_coverage)
        )
        coverage = np.bincount(configuration, minlength=len(demand)) / np.where(
            has_demand, demand, 1
        )
        total_coverage += coverage / coverage.max()
        usage[configuration] += 1 / coverage.max() / COVERING_ROUNDS
    return usage


def find_best_configuration(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack with capacity `len(prices) - 1` and return the selected sizes, largest first."""
    best_values = np.zeros(len(prices))
    last_sizes = [0] * len(prices)
    for remaining in range(1, len(prices)):
        candidate_values = prices[1 : remaining + 1] + best_values[remaining - 1 :: -1]
        last_sizes[remaining] = int(candidate_values.argmax()) + 1
        best_values[remaining] = candidate_values[last_sizes[remaining] - 1]
    selected, remaining = [], len(prices) - 1
    while remaining:
        selected.append(last_sizes[remaining])
        remaining -= last_sizes[remaining]
    return tuple(sorted((size for size in selected if prices[size] > 0), reverse=True))


class _PieceInventory:
    """Tracks unassigned pieces by length, and the patterns allocated so far."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        if not all(0 < length <= capacity for length in histogram):
            raise ValueError(f"Lengths must be from 1 to {capacity}")
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.drawn: Counter[tuple[int, ...]] = Counter()
        self._largest_draws = np.ceil(self.counts * MAX_ALLOCATION_FRACTION).astype(
            np.int64
        )

    def draw(self, slots: list[np.ndarray], max_sequences: int) -> int:
        """Allocate up to `max_sequences` identical sequences. `slots` lists the candidate lengths for each slot.

        Actual lengths differ slightly from their size classes, so the last two slots, and any with no available piece,
        are filled by best fit instead. Returns the number allocated, or 0 once the first slot's class is exhausted.
        """
        lengths: list[int] = []
        for slot in slots[: max(len(slots) - 2, 1)]:
            candidates = slot[slot <= self.capacity - sum(lengths)]
            if self.counts[candidates].any():
                self._take(lengths, candidates[self.counts[candidates].argmax()])
            elif not lengths:
                return 0
        if len(slots) == 2:
            self._take(lengths, *self._longest(self.capacity - sum(lengths)))
        while best_fit := self._best_fit(
            self.capacity - sum(lengths), slots[-1].mean() if len(slots) > 2 else 0
        ):
            self._take(lengths, *best_fit)

        unique_lengths, per_sequence = np.unique(lengths, return_counts=True)
        self.counts[unique_lengths] += per_sequence
        allocated = max(
            min(
                max_sequences,
                (
                    np.minimum(self.counts, self._largest_draws)[unique_lengths]
                    // per_sequence
                ).min(),
            ),
            1,
        )
        self.counts[unique_lengths] -= per_sequence * allocated
        self.drawn[tuple(sorted(lengths, reverse=True))] += allocated
        return allocated

    def _best_fit(self, remaining: int, target: float) -> tuple[int, ...]:
        """Return one or two lengths that sum to `remaining`, the shorter nearest `target`, else the longest that fits."""
        available = self.counts[: remaining + 1] > 0
        available[0] = True
        candidates = np.flatnonzero((available & available[::-1])[: remaining // 2 + 1])
        candidates = candidates[
            (2 * candidates < remaining) | (self.counts[candidates] > 1)
        ]
        if not len(candidates):
            return self._longest(remaining)
        shorter = candidates[np.abs(candidates - target).argmin()]
        return (remaining - shorter, shorter) if shorter else (remaining,)

    def _longest(self, remaining: int) -> tuple[int, ...]:
        return tuple(np.flatnonzero(self.counts[: remaining + 1])[-1:])

    def _take(self, lengths: list[int], *new_lengths: int) -> None:
        for length in new_lengths:
            self.counts[length] -= 1
            lengths.append(int(length))
