"""Word n-gram shingling and set overlap checks with suffix filtering."""

from bisect import bisect_left

import numpy as np

from muster.llm.support.arrays import lengths_to_offsets, mix64
from muster.llm.support.texts import WHITE_SPACE, Texts

_SUFFIX_FILTER_DEPTH = 3


def shingle_sets(texts: Texts, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, with per-text offsets.

    A text with at least one word but fewer than ``n_words`` produces a single shingle.
    """
    words = texts.words(WHITE_SPACE)
    counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross into the next one.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n_words), 0)
    shingles = np.zeros(len(padded), np.uint64)
    for offset in range(n_words):
        shingles *= 0x9E3779B97F4A7C15
        shingles[: len(padded) - offset] += padded[offset:]
    shingles = mix64(shingles)

    starts = words.offsets[:-1] + n_words * np.arange(len(texts))
    ends = starts + np.maximum(counts - n_words + 1, counts > 0)
    sets = [
        _distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])


def overlaps_by(left: np.ndarray, right: np.ndarray, needed: int) -> bool:
    """Return whether two sorted sets have at least ``needed`` elements in common."""
    max_distance = len(left) + len(right) - 2 * needed
    if hamming_lower_bound(memoryview(left), memoryview(right)) > max_distance:
        return False
    return len(np.intersect1d(left, right, assume_unique=True)) >= needed


def hamming_lower_bound(
    left: memoryview, right: memoryview, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Return the suffix filter's lower bound on the Hamming distance between two sorted sets.

    Both sets are recursively partitioned around a pivot. On each side, the size of the symmetric
    difference is at least the difference between the partition sizes.
    """
    if not depth or not left or not right:
        return abs(len(left) - len(right))
    left_idx = len(left) // 2
    right_idx = bisect_left(right, left[left_idx])
    is_shared = right_idx < len(right) and right[right_idx] == left[left_idx]
    below = hamming_lower_bound(left[:left_idx], right[:right_idx], depth - 1)
    above = hamming_lower_bound(
        left[left_idx + 1 :], right[right_idx + is_shared :], depth - 1
    )
    return below + above + (not is_shared)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
