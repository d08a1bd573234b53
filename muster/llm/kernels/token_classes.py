"""Token clustering by preceding context, using the exchange algorithm (Kneser and Ney, 1993).

Only the predicted token is clustered, not its context (Uszkoreit and Brants, 2008), so reassigning
a token changes the counts of just two classes.
"""

import numpy as np

_MAX_SWEEPS = 4
# Minimum gain per occurrence to reassign a token, set above rounding error. Ties would otherwise
# merge tokens that a longer context can distinguish, while leaving other classes empty.
_MIN_GAIN = 1e-4


def bucket_by_frequency(counts: np.ndarray, n_places: int) -> np.ndarray:
    """Map ids to buckets. The most frequent get their own, and the rest share the last eighth."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    n_shared = max(1, n_places // 8)
    n_dedicated = n_places - n_shared
    return np.where(ranks < n_dedicated, ranks, n_dedicated + ranks % n_shared).astype(
        np.int32
    )


def cluster_tokens(pair_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign each token a class, given bigram counts with tokens as rows and contexts as columns.

    Classes are initialised round-robin. Each token then moves to the class that maximises the bigram
    likelihood, until convergence or the sweep limit. Unseen tokens keep their initial class.
    """
    classes = np.arange(len(pair_counts)) % n_classes
    class_counts = np.zeros((n_classes, pair_counts.shape[1]))
    np.add.at(class_counts, classes, pair_counts)
    for _ in range(_MAX_SWEEPS):
        prev_classes = classes.copy()
        for token in np.flatnonzero(pair_counts.any(axis=1)):
            contexts = np.flatnonzero(pair_counts[token])
            token_counts = pair_counts[token, contexts]
            class_counts[classes[token], contexts] -= token_counts
            gains = _n_log_n_delta(class_counts[:, contexts], token_counts).sum(axis=1)
            gains -= _n_log_n_delta(class_counts.sum(axis=1), token_counts.sum())
            gains[classes[token]] += _MIN_GAIN * token_counts.sum()
            classes[token] = np.argmax(gains)
            class_counts[classes[token], contexts] += token_counts
        if np.array_equal(classes, prev_classes):
            break
    return classes.astype(np.int16)


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the increase in ``n * log(n)`` when each count is incremented."""
    return (counts + increments) * np.log(counts + increments) - counts * np.log(
        np.maximum(counts, 1)
    )
