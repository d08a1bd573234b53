"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension is treated as a term. Because weights can be negative, a block stores each term's
minimum as well as its maximum; the minimum gives the upper bound for the negated term.
"""

import numpy as np

from muster.llm.support.arrays import lengths_to_offsets

# Bounds are summed as floats. This relative margin safely covers the rounding error.
_ROUNDING_MARGIN = 1e-9

# Each matrix product scores at most one batch of queries against a *run* of adjacent blocks.
_QUERY_BATCH_SIZE = 256
_BLOCKS_PER_RUN = 32

_NO_SCORE = np.iinfo(np.int64).min


def order_by_similarity(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return a permutation that groups similar vectors into blocks, to tighten block bounds.

    Recursively bisects the vectors along the line between two distant points, until each range
    has at most ``block_size`` vectors.
    """
    points = vectors.astype(float)
    order = np.arange(len(vectors))
    ranges = [(0, len(vectors))]
    while ranges:
        start, end = ranges.pop()
        if end - start > block_size:
            members = points[order[start:end]]
            members -= members.mean(axis=0)
            pivot_a = members[(members @ members[0]).argmin()]
            pivot_b = members[(members @ pivot_a).argmin()]
            projection_order = np.argsort(members @ (pivot_a - pivot_b), kind="stable")
            order[start:end] = order[start:end][projection_order]
            middle = start + block_size * (
                (end - start + block_size) // (2 * block_size)
            )
            ranges += [(start, middle), (middle, end)]
    return order


class BlockIndex:
    """A forward index of document weights, with per-block term maxima and minima."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        extremes: np.ndarray,
    ) -> None:
        self.ids = ids
        self.weights = weights
        self.extremes = extremes.astype(float)
        rows = offsets[:-1, None] + np.arange(np.diff(offsets).max())
        self._members = np.where(rows < offsets[1:, None], rows, -1)
        self._largest = np.abs(self.extremes).max(initial=0)
        self.n_blocks_scored = 0

    def n_hits(self, own_ids: np.ndarray, k: int) -> np.ndarray:
        """Count the hits :meth:`top` returns per query: at most ``k``, excluding self-matches."""
        ids = np.sort(self.ids)
        n_excluded = np.searchsorted(ids, own_ids, "right") - np.searchsorted(
            ids, own_ids
        )
        return np.minimum(len(ids) - n_excluded, k)

    def top(
        self, query: np.ndarray, own_id: int | np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents, excluding ``own_id``.

        Ties are broken by ascending id. Given a matrix of queries and one id per query, the
        results are concatenated in query order.
        """
        queries = np.atleast_2d(query)
        own_ids = np.atleast_1d(own_id)
        split_points = range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
        batches = zip(np.split(queries, split_points), np.split(own_ids, split_points))
        _, ids, scores = np.hstack([self._search(*batch, k) for batch in batches])
        return ids, scores

    def _search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> np.ndarray:
        """Return the top-k *hits* as three rows: query index, document id and score.

        Each query visits runs in descending order of upper bound, in growing batches, and prunes
        blocks whose bound is below its k-th score. Blocks with an equal bound are kept, as they may
        contain a tie with a smaller id. Queries that visit a run together score the union of their
        candidate blocks.
        """
        magnitudes = self._largest * np.abs(queries).sum(axis=1, keepdims=True)
        queries = queries.astype(_lossless_matmul_dtype(magnitudes.max()))
        extremes = self.extremes.astype(np.result_type(queries, np.float32), copy=False)
        bounds = (
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]) @ extremes.T
        )
        bounds += _ROUNDING_MARGIN * magnitudes
        starts = np.arange(0, len(self.extremes), _BLOCKS_PER_RUN)
        run_bounds = np.maximum.reduceat(bounds, starts, axis=1)
        run_ranks = np.argsort(-run_bounds, axis=1).argsort(axis=1)
        top_hits = np.zeros((3, 0), np.int64)
        kth_scores = np.full((len(queries), 1), _NO_SCORE)

        def score_run(start: int, query_idx: np.ndarray) -> np.ndarray:
            thresholds = kth_scores[query_idx].astype(queries.dtype)
            is_candidate = (
                bounds[query_idx, start : start + _BLOCKS_PER_RUN] >= thresholds
            )
            blocks = start + np.flatnonzero(is_candidate.any(axis=0))
            ids, scores = self._score(queries[query_idx], blocks)
            row, column = np.divmod(np.flatnonzero(scores >= thresholds), len(ids))
            hits = np.stack(
                [query_idx[row], ids[column], scores[row, column].astype(np.int64)]
            )
            hits = hits[:, ids[column] != own_ids[query_idx[row]]]
            # First visits and ties can match every document, so truncate to limit memory use.
            return (
                _top_k_per_query(hits, k)[0] if len(row) > k * len(query_idx) else hits
            )

        is_pending = np.ones(run_bounds.shape, bool)
        rank_limit = 1
        while is_pending.any():
            is_active = is_pending & (run_ranks < rank_limit)
            runs = np.flatnonzero(is_active.any(axis=0))
            new_hits = [
                score_run(starts[run], np.flatnonzero(is_active[:, run]))
                for run in runs
            ]
            top_hits, ranks = _top_k_per_query(np.hstack([top_hits, *new_hits]), k)
            kth_query_idx, _, scores = top_hits[:, ranks == k - 1]
            kth_scores[kth_query_idx, 0] = scores
            is_pending &= ~is_active & (run_bounds >= kth_scores)
            rank_limit *= 4
        return top_hits

    def _score(
        self, queries: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids in ``blocks`` and their scores, with one row per query."""
        self.n_blocks_scored += len(queries) * len(blocks)
        rows = self._members[blocks].ravel()
        rows = rows[rows >= 0]
        return self.ids[rows], queries @ self.weights[rows].astype(queries.dtype).T


def _lossless_matmul_dtype(magnitude: float) -> type:
    """Return the fastest matmul dtype that exactly represents all integers up to ``magnitude``."""
    if magnitude < 2**24:
        return np.float32
    return np.float64 if magnitude < 2**53 else np.int64


def _top_k_per_query(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits in sorted order, and their zero-based ranks."""
    query_idx, ids, scores = hits
    order = np.lexsort((ids, -scores, query_idx))
    ranks = (
        np.arange(len(order))
        - lengths_to_offsets(np.bincount(query_idx))[query_idx[order]]
    )
    return hits[:, order[ranks < k]], ranks[ranks < k]
