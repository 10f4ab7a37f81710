"""Task-local steps of duplicate window detection: suffix bucketing and radix sort."""

from typing import NamedTuple

import numpy as np

from starsift.llm.batches import (
    sliding_uint64,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from starsift.llm.words import GOLDEN_RATIO_64, mix64, sorted_unique

DIGIT_BYTES = 8

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort suffixes by their first ``depth`` bytes, most significant digit first.

    The suffixes begin at ``starts`` and must be ordered by ascending ``buckets``. Each pass reads
    the next digit and reorders only the groups that it splits.
    Returns the start positions of suffixes still tied after ``depth`` bytes, in suffix order, and
    their group offsets. Each group holds the occurrences of one duplicate window.
    """
    all_digits = sliding_uint64(data, ">").astype(np.uint64)
    starts = starts.copy()
    # Whether each suffix is tied with the previous one. A trailing sentinel closes the last group.
    tied = np.ones(len(starts) + 1, bool)
    tied[find_run_offsets(buckets)] = False
    # The last digit overlaps the previous one to avoid reading past the depth.
    digit_offsets = [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]
    for offset in digit_offsets:
        digits = all_digits[offset:].take(starts)
        splits = np.flatnonzero((digits[1:] != digits[:-1]) & tied[1:-1])
        if len(splits):
            group_offsets = np.flatnonzero(~tied)
            groups = sorted_unique(np.searchsorted(group_offsets, splits, side="right"))
            sizes = group_offsets[groups] - group_offsets[groups - 1]
            indices = concat_ranges(group_offsets[groups - 1], sizes)
            order = indices[_order_within_groups(digits[indices], sizes)]
            starts[indices] = starts[order]
            tied[indices[1:]] &= digits[order[1:]] == digits[order[:-1]]
        if offset in (digit_offsets[0], digit_offsets[-1]):
            has_tie = tied[:-1] | tied[1:]
            starts = starts[has_tie]
            tied = np.append(tied[:-1][has_tie], False)
    return starts, np.flatnonzero(~tied)


def _order_within_groups(digits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Argsort digits within each group. A narrow group id dtype lets NumPy use radix sort."""
    digit_order = np.argsort(digits)
    group_ids = parent_indices(sizes).astype(np.min_scalar_type(len(sizes)))
    return digit_order[np.argsort(group_ids[digit_order], kind="stable")]


class MinimizerRuns(NamedTuple):
    """Runs of adjacent suffixes whose windows have the same minimizer.

    ``n_seeds`` counts the distinct text positions where the minimizer first occurs in a run's windows.
    If it is 1, the minimizer has a different offset in each window, so no two windows are equal.
    """

    text: np.ndarray
    first: np.ndarray
    n_suffixes: np.ndarray
    minimizer: np.ndarray
    n_seeds: np.ndarray


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, seed: int
) -> MinimizerRuns:
    """Group adjacent suffixes into runs by the minimizer of their windows.

    A window's minimizer is the hash of its ``seed``-byte substring with the smallest upper 32 hash
    bits. Ties go to the leftmost substring, so equal windows have equal minimizers. Every text must
    be at least ``window`` bytes long.
    """
    seed_hashes = _hash_substrings(data, seed)
    # Pack the position into the low 32 bits so that each minimum also gives its location.
    minima = seed_hashes & ~_LOW_32_BITS_MASK
    minima |= np.arange(len(seed_hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - seed + 1):
        minima = np.minimum(minima[:-step], minima[step:])

    text_ends = offsets[1:] - window + 1
    boundaries = sorted_unique(
        np.concatenate([find_run_offsets(minima), offsets[:-1], text_ends])
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    within_text = boundaries[:-1] < text_ends[text_idx]
    text_idx = text_idx[within_text]
    starts = boundaries[:-1][within_text]
    ends = boundaries[1:][within_text]
    minimizers = seed_hashes[minima[starts] & _LOW_32_BITS_MASK]

    run_offsets = find_run_offsets(text_idx, minimizers)
    first_idx = run_offsets[:-1]
    last_idx = run_offsets[1:] - 1
    text_idx = text_idx[first_idx]
    starts = starts[first_idx]
    return MinimizerRuns(
        text_idx,
        starts - offsets[text_idx],
        ends[last_idx] - starts,
        minimizers[first_idx],
        np.diff(run_offsets),
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, in order of start position."""
    hashes = sliding_uint64(data)[: len(data) - DIGIT_BYTES + 1] * GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    steps = _doubling_steps(DIGIT_BYTES, length)
    factors = mix64(np.arange(1, len(steps) + 1, dtype=np.uint64)) | np.uint64(1)
    for step, factor in zip(steps, factors):
        next_hashes = hashes[step:]
        hashes = hashes[:-step] * factor
        hashes += next_hashes
    return hashes


def _doubling_steps(length: int, target: int) -> list[int]:
    """Return the increments that grow ``length`` to ``target``, at most doubling it each time."""
    steps = []
    while length < target:
        steps.append(min(length, target - length))
        length += steps[-1]
    return steps
