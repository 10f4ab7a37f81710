"""Sequence packing plans, computed from the histogram of chunk lengths alone.

A *pattern* is a multiset of lengths that fits in one sequence. The configuration linear program
minimizes the total number of pattern copies while meeting the demand for every length. The problem
size depends on the capacity, not on the number of chunks.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# (length, count) pairs, sorted by descending length.
Pattern = tuple[tuple[int, int], ...]

# A pattern's usage is proportional to exp(value / temperature).
_FIRST_TEMPERATURE = 0.03
_LAST_TEMPERATURE = 0.0003
_UPDATES_PER_PRICING = 150


class SequenceBatch(NamedTuple):
    """A group of sequences that share the same packing pattern."""

    pattern: Pattern
    copies: int


def plan_sequences(demand: np.ndarray, pricings: int = 24) -> list[SequenceBatch]:
    """Plan sequences that hold exactly ``demand[length]`` chunks of each length.

    The capacity is ``len(demand) - 1``, and ``demand[0]`` must be zero.
    """
    return (
        round_solution(solve_relaxation(demand, pricings), demand)
        if demand.any()
        else []
    )


def solve_relaxation(demand: np.ndarray, pricings: int) -> dict[Pattern, float]:
    """Solve the LP relaxation with multiplicative weights, returning fractional copies per pattern.

    Every length has a dual price. Patterns are used in proportion to the exponential of their
    value, and each price is multiplied by a power of its length's demand-to-supply ratio. Each
    pricing round solves a knapsack to add the highest-value patterns and lowers the temperature.
    """
    lengths = np.flatnonzero(demand)
    prices = np.zeros(len(demand))
    prices[lengths] = lengths / (len(demand) - 1)
    scale = demand[lengths].mean()
    pattern_pool = dict.fromkeys(((length, 1),) for length in lengths.tolist())
    for temperature in np.geomspace(_FIRST_TEMPERATURE, _LAST_TEMPERATURE, pricings):
        pattern_pool.update(dict.fromkeys(find_best_patterns(prices, lengths)))
        entries = [
            (index, *entry)
            for index, pattern in enumerate(pattern_pool)
            for entry in pattern
        ]
        column_indices, row_indices, counts = np.array(entries).T.copy()
        for _ in range(_UPDATES_PER_PRICING):
            pattern_values = np.bincount(column_indices, prices[row_indices] * counts)
            copies = scale * np.exp(
                np.clip((pattern_values - 1) / temperature, -200, 200)
            )
            supply = np.bincount(row_indices, copies[column_indices] * counts)
            prices[lengths] *= (demand[lengths] / supply[lengths]) ** temperature
    return dict(zip(pattern_pool, copies.tolist()))


def find_best_patterns(prices: np.ndarray, lengths: np.ndarray) -> list[Pattern]:
    """Return the highest-value pattern containing each length, using one unbounded knapsack."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for space in range(lengths[0], capacity + 1):
        feasible_lengths = lengths[: np.searchsorted(lengths, space, side="right")]
        values = prices[feasible_lengths] + best_value[space - feasible_lengths]
        # Break ties (within rounding error) by longest chunk, which shortens backtracking.
        best_index = np.flatnonzero(values >= values.max() - 1e-12)[-1]
        best_value[space], last_length[space] = values[best_index], int(
            feasible_lengths[best_index]
        )

    def reconstruct_pattern(length: int) -> Pattern:
        length_counts = Counter([length])
        space = capacity - length
        while last_length[space]:
            length_counts[last_length[space]] += 1
            space -= last_length[space]
        return _make_pattern(length_counts)

    return [reconstruct_pattern(length) for length in lengths.tolist()]


def round_solution(
    solution: dict[Pattern, float], demand: np.ndarray
) -> list[SequenceBatch]:
    """Round the copies down, then up while demand remains, and pack the remainder by best fit."""
    remaining, allocated = demand.tolist(), Counter()

    def allocate(pattern: Pattern, max_copies: int) -> None:
        copies = min(
            max_copies, *(remaining[length] // count for length, count in pattern)
        )
        allocated[pattern] += copies
        for length, count in pattern:
            remaining[length] -= copies * count

    for pattern in sorted(solution, key=_count_tokens, reverse=True):
        allocate(pattern, int(solution[pattern]))
    for pattern in sorted(
        solution, key=lambda pattern: solution[pattern] % 1, reverse=True
    ):
        allocate(pattern, round(solution[pattern] % 1))
    return _best_fit_decreasing(
        [SequenceBatch(*batch) for batch in (+allocated).items()], remaining
    )


def _best_fit_decreasing(
    batches: list[SequenceBatch], remaining: list[int]
) -> list[SequenceBatch]:
    """Pack the remaining chunks, longest first, where they leave the least free space."""
    capacity = len(remaining) - 1
    by_free_space = defaultdict(list)

    def add_batch(pattern: Pattern, copies: int) -> None:
        if pattern and copies:
            by_free_space[capacity - _count_tokens(pattern)].append(
                SequenceBatch(pattern, copies)
            )

    for batch in batches:
        add_batch(*batch)
    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            pattern, copies = (
                by_free_space[space].pop()
                if space < capacity
                else ((), remaining[length])
            )
            count = min(space // length, remaining[length])
            n_filled = min(copies, remaining[length] // count)
            add_batch(
                _make_pattern(Counter(dict(pattern)) + Counter({length: count})),
                n_filled,
            )
            add_batch(pattern, copies - n_filled)
            remaining[length] -= n_filled * count
    return sorted(
        (batch for batches in by_free_space.values() for batch in batches), reverse=True
    )


def _make_pattern(length_counts: Counter) -> Pattern:
    return tuple(sorted(length_counts.items(), reverse=True))


def _count_tokens(pattern: Pattern) -> int:
    return sum(length * count for length, count in pattern)
