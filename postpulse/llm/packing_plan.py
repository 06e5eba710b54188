"""Bin packing over a length histogram, using linear grouping and best fit.

Follows Fernandez de la Vega and Lueker ("Bin Packing Can Be Solved within 1 + e in Linear Time",
1981). Identical sequences are run-length encoded, so time and memory depend on the capacity rather
than the number of documents.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Items up to this fraction of the capacity count as small and only fill gaps left by large items.
_SMALL_SHARE = 1 / 5
# The LP solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-3
_EPSILON = 1e-9


class SequenceRun(NamedTuple):
    """A run of identical sequences, each holding the same ordered ``(length, copies)`` pairs."""

    n_sequences: int
    contents: tuple[tuple[int, int], ...]


def _round_up_lengths(
    counts: Mapping[int, int], n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up within equal-count groups. Return the ascending sizes and their counts."""
    lengths = np.array(sorted(counts))
    ends = np.cumsum([counts[length] for length in lengths])
    group_ends = np.arange(ends[-1], 0, -math.ceil(ends[-1] / n_groups))[::-1]
    sizes, size_idx = np.unique(
        lengths[np.searchsorted(ends, group_ends)], return_inverse=True
    )
    return sizes, np.bincount(size_idx, np.diff(group_ends, prepend=0))


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the count per size that maximises one sequence's total price (unbounded knapsack)."""
    # Sizes are ascending. Prune any size that is not worth more than every smaller one.
    useful = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(_EPSILON, prices[:-1]))
    )
    lengths, values = sizes[useful], prices[useful]
    # Negative indices wrap around into the second half, where -inf marks them as infeasible.
    best = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    for start in range(lengths[0], capacity + 1, lengths[0]):
        capacities = np.arange(start, min(start + lengths[0], capacity + 1))
        best[capacities] = (best[capacities[:, None] - lengths] + values).max(axis=1)
    configuration = np.zeros(len(sizes))
    remaining = capacity
    while remaining >= lengths[0]:
        choice = (best[remaining - lengths] + values).argmax()
        configuration[useful[choice]] += 1
        remaining -= lengths[choice]
    return configuration


def find_optimal_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (counts per size) and usage that meet demand at minimum cost.

    Solves the LP relaxation with the revised simplex method and knapsack-based column generation
    (Gilmore and Gomory, 1961). ``sizes`` must be sorted in ascending order.
    """
    configurations = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / configurations.diagonal())
    # Equal demands create ties that can make the simplex method cycle. A tiny jitter breaks them.
    jitter = 1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    usage = inverse @ (demand * jitter)
    lower_bound = sizes @ demand / capacity
    while True:
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, prices @ demand / (prices @ entering))
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            return configurations.astype(int), inverse @ demand
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[(usage[candidates] / direction[candidates]).argmin()]
        row = inverse[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        usage -= direction * step
        inverse[leaving], usage[leaving], configurations[leaving] = row, step, entering


class _UnplacedItems:
    """Tracks the large items not yet assigned to a sequence."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = Counter(counts)
        self._lengths = sorted(counts)

    def _take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if count and not self.counts[length]:
            self._lengths.remove(length)

    def substitute(
        self, slots: Sequence[int], n_sequences: int, capacity: int
    ) -> Iterator[SequenceRun]:
        """Fill ``n_sequences`` sequences, replacing each rounded-up slot with an actual item.

        Each slot takes the longest item that fits its size plus any space left by earlier slots.
        This reclaims space lost to rounding and never deprives another slot of its item.
        """
        while n_sequences > 0:
            free_space, contents = capacity - sum(slots), Counter()
            for slot in slots:
                free_space += slot
                if n_fitting := bisect_right(self._lengths, free_space):
                    length = self._lengths[n_fitting - 1]
                    self._take(length, 1)
                    contents[length] += 1
                    free_space -= length
            # Repeat this sequence until one of its lengths is exhausted.
            repeat_limits = [
                self.counts[length] // copies for length, copies in contents.items()
            ]
            n_repeats = min([n_sequences - 1, *repeat_limits])
            for length, copies in contents.items():
                self._take(length, n_repeats * copies)
            yield SequenceRun(1 + n_repeats, tuple(contents.items()))
            n_sequences -= 1 + n_repeats


class _BestFitPacker:
    """Best-fit packer that indexes sequence runs by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._runs: dict[int, list[SequenceRun]] = defaultdict(list)
        self._rooms: list[int] = []

    def add(self, run: SequenceRun) -> None:
        if run.n_sequences and run.contents:
            free_space = self._capacity - sum(
                length * copies for length, copies in run.contents
            )
            self._runs[free_space].append(run)
            insort(self._rooms, free_space)

    def place(self, length: int, count: int) -> None:
        """Place each of ``count`` items in the fullest sequence it fits, or open a new one."""
        while count:
            idx = bisect_left(self._rooms, length)
            free_space = (
                self._rooms.pop(idx) if idx < len(self._rooms) else self._capacity
            )
            run = (
                self._runs[free_space].pop()
                if free_space < self._capacity
                else SequenceRun(count, ())
            )
            # A sequence is still the best fit after taking an item, so add as many copies as fit.
            copies = min(free_space // length, count)
            n_filled = min(run.n_sequences, count // copies)
            self.add(SequenceRun(n_filled, (*run.contents, (length, copies))))
            self.add(SequenceRun(run.n_sequences - n_filled, run.contents))
            count -= n_filled * copies

    def runs(self) -> list[SequenceRun]:
        return [run for _, runs in sorted(self._runs.items()) for run in runs]


def plan_packing(
    counts: Mapping[int, int], capacity: int, n_groups: int
) -> list[SequenceRun]:
    """Return sequence runs that pack exactly ``counts[length]`` items of each length.

    Large lengths are rounded up within ``n_groups`` equal-count groups, which adds at most as many
    sequences as one group has items. The few rounded sizes are packed by an LP, then replaced with
    actual lengths. Small items and leftovers from the fractional solution are placed by best fit.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and the capacity of {capacity}")
    large_counts = {
        length: n for length, n in counts.items() if length > _SMALL_SHARE * capacity
    }
    unplaced = _UnplacedItems(large_counts)
    packer = _BestFitPacker(capacity)
    if large_counts:
        sizes, demand = _round_up_lengths(large_counts, n_groups)
        configurations, usage = find_optimal_configurations(sizes, demand, capacity)
        slots = [
            np.repeat(sizes, configuration)[::-1].tolist()
            for configuration in configurations
        ]
        # Reclaimed space carries over to progressively shorter slots, and finally to small items.
        for idx in sorted(range(len(slots)), key=lambda i: -slots[i][-1]):
            n_sequences = math.floor(usage[idx] + _EPSILON)
            for run in unplaced.substitute(slots[idx], n_sequences, capacity):
                packer.add(run)
    for length, count in sorted({**counts, **unplaced.counts}.items(), reverse=True):
        packer.place(length, count)
    return packer.runs()
