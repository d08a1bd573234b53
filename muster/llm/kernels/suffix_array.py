"""Suffix array construction by induced sorting, and permuted longest-common-prefix (PLCP) arrays.

Sorting uses SA-IS (Nong, Zhang and Chan, 2009). The PLCP array is computed from the irreducible LCP
values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from muster.llm.support.arrays import lengths_to_offsets, concat_ranges, run_offsets
from muster.llm.support.texts import sliding_uint64

_UNFILLED = -1
_NO_BUCKET = -1
# Below this many slots, a plain loop is faster than vectorized operations.
_SHORT_RUN_LENGTH = 48


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def permuted_lcp(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``sa``, in text order."""
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[sa[1:]] = sa[:-1]
    positions = np.arange(size, dtype=np.int32)
    # An LCP value is reducible if a matching suffix pair just shifts by a byte: the match end is unchanged.
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = previous[1:] == previous[:-1] + 1
    is_reducible[1:] &= data[:-1] == data.take(previous[:-1], mode="clip")
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible].astype(np.int64)
    )
    return np.maximum.accumulate(match_ends) - positions


def prefix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position, equal if and only if the next ``length`` bytes are equal."""
    sa = suffix_array(data)
    is_class_start = permuted_lcp(data, sa) < length
    classes = np.empty(len(data), np.int32)
    classes[sa] = np.cumsum(is_class_start.take(sa), dtype=np.int32) - 1
    return classes


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    sizes = np.bincount(text)
    if sizes.max() == 1:
        sa = np.empty(len(text), np.int32)
        sa[np.cumsum(sizes)[text] - 1] = np.arange(len(text))
        return sa

    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, sizes, is_s_type)

    substring_order = buckets.induce(
        lms_positions[_stable_order(text[lms_positions])[1]]
    )
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    lms_order = lms_indices.take(substring_order.compress(is_lms.take(substring_order)))
    del substring_order, lms_indices
    return buckets.induce(
        lms_positions.take(
            _sort_suffixes(_rank_lms_substrings(text, lms_positions, lms_order))
        )
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix) by comparing the next distinct symbol."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(runs))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each leftmost S-type (LMS) substring."""
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1).take(lms_order)
    starts = lms_positions.take(lms_order)
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~differs)[1:]
    for batch in np.array_split(same_length, len(same_length) // 16_384 + 1):
        positions = concat_ranges(starts[batch], lengths[batch])
        prev_positions = positions + np.repeat(
            starts[batch - 1] - starts[batch], lengths[batch]
        )
        mismatches = np.flatnonzero(text.take(positions) != text.take(prev_positions))
        differs[
            batch[
                np.searchsorted(lengths_to_offsets(lengths[batch]), mismatches, "right")
                - 1
            ]
        ] = True
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = np.cumsum(differs, dtype=np.int32)
    return ranks


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type ones."""

    def __init__(
        self, text: np.ndarray, sizes: np.ndarray, is_s_type: np.ndarray
    ) -> None:
        self.text = text
        self.sizes = sizes
        self.ends = np.cumsum(sizes)
        n_s_type = np.bincount(text.compress(is_s_type), minlength=len(sizes))
        type_counts = np.column_stack([sizes - n_s_type, n_s_type]).ravel()
        self.holds_smaller = np.repeat(np.tile([False, True], len(sizes)), type_counts)
        # Bucket of the suffix starting one symbol earlier, if it is L-type (larger) or S-type (smaller).
        self.larger_before = np.roll((text + 1) * ~is_s_type + _NO_BUCKET, 1)
        self.smaller_before = np.roll((text + 1) * is_s_type + _NO_BUCKET, 1)
        self.smaller_before[0] = _NO_BUCKET

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes."""
        symbols = self.text.take(sorted_lms)
        gaps = self.ends - np.cumsum(np.bincount(symbols, minlength=len(self.sizes)))
        # Suffix 0 induces nothing, so it is a safe placeholder for slots that the first pass skips.
        sa = self.holds_smaller.astype(np.int32) + _UNFILLED
        sa[np.arange(len(sorted_lms)) + gaps.take(symbols)] = sorted_lms
        _induce_sort(sa, self.ends - self.sizes, self.larger_before)

        np.putmask(sa[1:], self.holds_smaller[1:], _UNFILLED)
        reversed_sa = sa[::-1].copy()
        _induce_sort(reversed_sa, len(sa) - self.ends, self.smaller_before)
        return reversed_sa[::-1].copy()


def _induce_sort(
    sa: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan the slots once, inserting each suffix's predecessor at the head of its bucket.

    All slots up to the first unfilled one are final, so they can be processed as one batch.
    """
    slot_view, head_view, bucket_view = map(
        memoryview, (sa, heads, predecessor_buckets)
    )
    position, n_ready = 0, 0
    while position < len(sa):
        lookahead = sa[position : position + min(2 * n_ready + 512, 32_768)]
        min_index = int(lookahead.argmin())
        n_ready = min_index if lookahead[min_index] == _UNFILLED else len(lookahead)
        if n_ready < _SHORT_RUN_LENGTH:
            n_ready = _SHORT_RUN_LENGTH
            for suffix in slot_view[position : position + n_ready]:
                if (bucket := bucket_view[suffix]) != _NO_BUCKET:
                    slot_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
        else:
            buckets = predecessor_buckets.take(lookahead[:n_ready])
            (inducing,) = (buckets != _NO_BUCKET).nonzero()
            buckets, bucket_order = _stable_order(buckets.take(inducing))
            runs = run_offsets(buckets)
            run_starts = runs[:-1]
            counts = runs[1:] - runs[:-1]
            target_buckets = buckets.take(run_starts)
            slots = (heads.take(target_buckets) - run_starts).repeat(
                counts
            ) + np.arange(len(buckets))
            sa[slots] = lookahead.take(inducing.take(bucket_order)) - 1
            heads[target_buckets] += counts
        position += n_ready


def _stable_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the symbols and return them with their original indices."""
    sort_keys = (symbols.astype(np.int64) << 32) | np.arange(len(symbols))
    sort_keys.sort()
    return sort_keys >> 32, sort_keys & 0xFFFFFFFF


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix pair, comparing wider windows as fewer pairs remain."""
    words = np.ascontiguousarray(sliding_uint64(data))
    limits = len(data) - np.maximum(left, right)
    lengths = _count_matching_bytes(words.take(left) ^ words.take(right))
    matching = np.flatnonzero((lengths == 8) & (limits > 8))
    while len(matching):
        steps = 8 * np.arange(1 + 16_384 // len(matching))
        offsets = lengths[matching, None] + steps
        differences = words.take(left[matching, None] + offsets, mode="clip")
        differences ^= words.take(right[matching, None] + offsets, mode="clip")
        first_mismatch = (differences != 0).argmax(axis=1)
        difference = differences[np.arange(len(matching)), first_mismatch]
        n_matched = np.where(difference, steps[first_mismatch], steps[-1])
        lengths[matching] += n_matched + _count_matching_bytes(difference)
        matching = matching[(difference == 0) & (lengths[matching] < limits[matching])]
    return np.minimum(lengths, limits)


def _count_matching_bytes(differences: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(~differences & (differences - 1)) >> 3).astype(np.int64)
