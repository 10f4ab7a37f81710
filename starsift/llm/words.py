"""Vectorized 64-bit hashing of the words and word shingles in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    sliding_uint64,
    concat_ranges,
)

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup tables of the UTF-8 bytes allowed in a word. Every non-ASCII character counts as a letter.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


class Hashes(NamedTuple):
    """A ragged array of hashes: ``values[bounds[i] : bounds[i + 1]]`` belongs to text ``i``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sets(self) -> list[np.ndarray]:
        """Return the distinct hashes of each text in ascending order."""
        return [
            sorted_unique(hashes) for hashes in np.split(self.values, self.bounds[1:-1])
        ]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span. Spans must be non-empty."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = _hash_chunks(windows[starts], lengths)
    # Only spans over eight bytes have extra chunks, whose hashes are added to the first chunk's.
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    offsets = (
        np.repeat(starts[long_spans], n_extra)
        + concat_ranges(np.ones_like(n_extra), n_extra) * 8
    )
    extra_hashes = _hash_chunks(
        windows[offsets], np.repeat(ends[long_spans], n_extra) - offsets
    )
    hashes[long_spans] += np.add.reduceat(extra_hashes, sizes_to_offsets(n_extra)[:-1])
    return hashes


def hash_words(texts: pa.Array, alphabet: np.ndarray) -> Hashes:
    """Tokenize each text into maximal runs of ``alphabet`` bytes and hash each token."""
    data, offsets = as_bytes(texts)
    starts, ends = _find_word_spans(alphabet[data], offsets)
    return Hashes(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def hash_stems_and_endings(
    texts: pa.Array, alphabet: np.ndarray, stem_chars: int
) -> Hashes:
    """Like ``hash_words``, but split words over ``stem_chars`` characters into stem and suffix."""
    data, offsets = as_bytes(texts)
    starts, ends = _find_word_spans(alphabet[data], offsets)
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    stem_limits = char_offsets.take(
        np.searchsorted(char_offsets, starts) + stem_chars, mode="clip"
    )
    splits = np.minimum(stem_limits, ends)
    starts = np.column_stack([starts, splits]).ravel()
    ends = np.column_stack([splits, ends]).ravel()
    span_idx = np.flatnonzero(starts < ends)
    # Add 1 to suffix hashes to distinguish them from words with the same spelling.
    hashes = hash_spans(data, starts[span_idx], ends[span_idx]) + (span_idx % 2).astype(
        np.uint64
    )
    return Hashes(hashes, np.searchsorted(starts[span_idx], offsets))


def shingles(words: Hashes, shingle_size: int) -> Hashes:
    """Hash every sliding window of ``shingle_size`` words.

    A shorter text produces one shingle, and a text with no words produces none.
    """
    counts = np.maximum(words.sizes - shingle_size + 1, np.minimum(words.sizes, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    hashes = words.values[starts]
    for offset in range(1, shingle_size):
        combined = chain(hashes, words.values.take(starts + offset, mode="clip"))
        hashes = np.where(starts + offset < text_ends, combined, hashes)
    return Hashes(hashes, sizes_to_offsets(counts))


def _hash_chunks(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each eight-byte chunk, ignoring bytes past the end of its span."""
    excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).astype(np.uint64)
    return chain(remaining_bytes.astype(np.uint64), mix64(chunks << excess_bits))


def _find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mid_word = np.zeros(len(word_mask) + 1, bool)
    mid_word[1:-1] = word_mask[1:] & word_mask[:-1]
    mid_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~mid_word[:-1]),
        np.flatnonzero(word_mask & ~mid_word[1:]) + 1,
    )
