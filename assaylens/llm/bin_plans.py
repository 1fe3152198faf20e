"""Bin-packing planners that pack chunks into sequences using only a histogram of chunk lengths.

Chunks of the same length are placed in bulk, so time and memory depend on the sequence capacity
rather than on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of `(length, count)` runs of chunks, shared by `n_sequences` sequences."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int

    @property
    def n_tokens(self) -> int:
        """The number of tokens in each sequence with this pattern."""
        return sum(length * count for length, count in self.runs)


class SlotRange(NamedTuple):
    """The slots assigned to chunks of a given `length` with ranks in `[first_rank, end_rank)`.

    Each sequence from `first_sequence` on holds `per_sequence` of them, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def assign_slots(plan: Sequence[PackingPattern]) -> Iterator[SlotRange]:
    """Number the sequences in a plan and assign their slots to chunks by length and rank."""
    next_rank, sequence_id = Counter(), 0
    for runs, n_sequences in plan:
        offset = 0
        for length, count in runs:
            first_rank = next_rank[length]
            next_rank[length] += count * n_sequences
            yield SlotRange(
                length, first_rank, next_rank[length], count, sequence_id, offset
            )
            offset += length * count
        sequence_id += n_sequences


class _FreeSpaceTree:
    """A max segment tree that indexes open sequences by their free space."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._patterns: dict[int, list[PackingPattern]] = defaultdict(list)

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._patterns[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def put(self, pattern: PackingPattern) -> None:
        if pattern.n_sequences:
            free_space = self._capacity - pattern.n_tokens
            self._patterns[free_space].append(pattern)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> PackingPattern:
        """Pop a pattern with the least free space that fits `length`. Such a pattern must exist."""
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        pattern = self._patterns[node - self._first_leaf].pop()
        self._refresh(node - self._first_leaf)
        return pattern

    def used(self) -> list[PackingPattern]:
        return [
            p
            for space in sorted(self._patterns)
            for p in self._patterns[space]
            if p.runs
        ]


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each chunk, longest first, in the fullest sequence that can still fit it."""
    tree = _FreeSpaceTree(capacity)
    tree.put(PackingPattern((), sum(counts.values())))
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = tree.take_tightest(length)
            # A sequence that receives a chunk remains the best fit until it cannot fit another.
            per_sequence = min((capacity - best_fit.n_tokens) // length, remaining)
            n_sequences = min(best_fit.n_sequences, remaining // per_sequence)
            tree.put(
                PackingPattern((*best_fit.runs, (length, per_sequence)), n_sequences)
            )
            tree.put(PackingPattern(best_fit.runs, best_fit.n_sequences - n_sequences))
            remaining -= per_sequence * n_sequences
    return tree.used()


class _SumIndex:
    """Counts of unplaced chunks, with subset-sum lookup tables for one, two and three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int, prefer_balanced: bool):
        self._even_pairs = prefer_balanced
        self.stock = np.zeros(capacity + 1, np.int64)
        self.stock[list(counts)] = list(counts.values())
        self._singles = np.sign(self.stock)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def consume(self, lengths: Counter) -> PackingPattern:
        """Remove a combination of lengths as many times as possible and return its pattern."""
        n_sequences = int(
            min(self.stock[length] // count for length, count in lengths.items())
        )
        for length, count in lengths.items():
            self.stock[length] -= count * n_sequences
            if not self.stock[length]:
                self._unlist(length)
        return PackingPattern(tuple(sorted(lengths.items(), reverse=True)), n_sequences)

    def _unlist(self, length: int) -> None:
        """Subtract the ordered pairs and triples that contain `length` one, two or three times."""

        def shift(table: np.ndarray, multiple: int) -> np.ndarray:
            return np.pad(table, (multiple * length, 0))[: len(table)]

        impulse = np.eye(1, len(self.stock), dtype=np.int64)[0]
        self._singles[length] = 0
        self._pairs -= 2 * shift(self._singles, 1) + shift(impulse, 2)
        self._triples -= 3 * shift(self._pairs, 1) + 3 * shift(self._singles, 2)
        self._triples -= shift(impulse, 3)

    def spare(self, reserved: Counter, max_length: int) -> np.ndarray:
        """Return the available counts for lengths up to `max_length`, excluding `reserved`."""
        available = self.stock.copy()
        available[list(reserved)] -= np.array(list(reserved.values()), np.int64)
        return available[: max_length + 1]

    def complement(self, available: np.ndarray) -> list[int]:
        """Return the fewest lengths (at most three) that sum to the gap, `len(available) - 1`."""
        gap = len(available) - 1
        if available[gap]:
            return [gap]
        if self._pairs[gap] and (pair := self._pair(available)):
            return pair
        if self._triples[gap]:
            candidates = np.flatnonzero(available * self._pairs[gap::-1])
            for first in candidates[
                np.argsort(abs(3 * candidates - gap), kind="stable")
            ].tolist():
                remaining = available - (np.arange(gap + 1) == first)
                if pair := self._pair(remaining[: gap - first + 1]):
                    return [first, *pair]
        return []

    def _pair(self, available: np.ndarray) -> list[int]:
        """Return a pair that fills the gap: the most balanced if `_even_pairs`, else the least."""
        gap = len(available) - 1
        needed = 1 + (2 * np.arange(gap + 1) == gap)
        shorter = np.flatnonzero(
            (np.minimum(available, available[::-1]) >= needed)[: gap // 2 + 1]
        )
        if not len(shorter):
            return []
        length = int(shorter[-1 if self._even_pairs else 0])
        return [length, gap - length]


def exact_complements(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Start each sequence with the longest remaining chunk and fill the gap exactly if possible.

    The gap is looked up among the sums of one, two and three available chunks. If no sum matches,
    the best-fitting chunk is added and the lookup is repeated for the remaining gap.

    Unbalanced pairs use up long chunks, which are hard to place later. Balanced pairs conserve
    short chunks, which are scarce when lengths are similar. Both strategies are tried, and the plan
    with fewer sequences is returned.
    """
    plans = (
        _fill_gaps(_SumIndex(counts, capacity, balanced), capacity)
        for balanced in (False, True)
    )
    return min(plans, key=lambda plan: sum(pattern.n_sequences for pattern in plan))


def _fill_gaps(index: _SumIndex, capacity: int) -> list[PackingPattern]:
    plan = []
    while index.stock.any():
        chosen, gap = Counter(), capacity
        while (available := index.spare(chosen, gap)).any():
            lengths = (chosen and index.complement(available)) or [
                int(np.flatnonzero(available)[-1])
            ]
            chosen.update(lengths)
            gap -= sum(lengths)
        plan.append(index.consume(chosen))
    return plan
