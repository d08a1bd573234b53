"""Content-defined anchors: a short substring of each window, chosen independently of its offset.

Adjacent windows usually share an anchor, so a text has far fewer anchors than windows. Anchors are
selected as mod-minimizers (Groot Koerkamp and Pibiri, 2024), which stay sparse even when they span
more than half a window. At that length, chance collisions are rare.
"""

from typing import NamedTuple

import numpy as np

from muster.llm.support.arrays import run_offsets
from muster.llm.support.texts import Texts, hash_spans, sliding_uint64

# Process positions in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_BITS = 24


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: start offset, window count and anchor hash."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def find_anchor_runs(texts: Texts, window: int) -> AnchorRuns:
    """Return anchor runs covering every ``window``-byte window contained in a single text."""
    n_candidates = max(1, (window - 6) // 2)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_boundary[texts.offsets] = is_boundary[start_limits] = True

    anchors = np.zeros(len(texts.data), np.int32)
    for offset in range(0, len(texts.data) - window + 1, _CHUNK_SIZE):
        positions = _select_anchor_positions(
            texts.data[offset : offset + _CHUNK_SIZE + window - 1], window, n_candidates
        )
        anchors[offset : offset + len(positions)] = offset + positions
    is_boundary[run_offsets(anchors)] = True

    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    in_bounds = starts < start_limits[texts.rows_at(starts)]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]
    hashes = hash_spans(
        texts.data, anchors[starts].astype(np.int64), window - n_candidates + 1
    )
    return AnchorRuns(starts, lengths, hashes)


def _select_anchor_positions(
    data: np.ndarray, window: int, n_candidates: int
) -> np.ndarray:
    """Return each window's anchor position in ``data``.

    The anchor's offset within its window is that of the minimum-hash seed, modulo ``n_candidates``.
    """
    n_seeds = min(2 * n_candidates, window)
    seed_bytes = window - n_seeds + 1
    min_hashes = sliding_uint64(data)[: len(data) - seed_bytes + 1] << (
        64 - 8 * seed_bytes
    )
    min_hashes *= 0x9E3779B97F4A7C15
    min_hashes >>= _POSITION_BITS
    min_hashes <<= _POSITION_BITS
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    n_covered = 1
    while n_covered < n_seeds:
        step = min(n_covered, n_seeds - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    positions = min_hashes.astype(np.int32) & ((1 << _POSITION_BITS) - 1)
    in_second_half = (
        positions - np.arange(len(positions), dtype=np.int32) >= n_candidates
    )
    return positions - in_second_half * np.int32(n_candidates)
