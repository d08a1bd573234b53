"""Exact substring deduplication across documents using sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes. A corpus-wide suffix array would make equal
windows adjacent but would not fit in one task. Per-shard suffix arrays give the same result as
long as equal windows reach the same shard, which routing by anchor guarantees:

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate.
2. Deduplicate windows within each block using a suffix array, keeping the earliest. Even a passage
   that appears in a third of all documents is then emitted only once per block.
3. Merge the remaining windows into passages and shuffle them to shards. Each shard uses its suffix
   array and common prefixes to find the windows that also occur in an earlier document.
4. Send the duplicate positions back to their blocks and remove those spans from the texts.

Hashes are used only for routing; equality is always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from muster.llm.kernels.anchors import AnchorRuns, find_anchor_runs
from muster.llm.kernels.suffix_array import prefix_classes
from muster.llm.support.arrays import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_structs,
)
from muster.llm.support.corpus import BLOCK_BYTES, Block, Corpus
from muster.llm.support.tally import Occurrences, DistributedCounter
from muster.llm.support.tasks import Columns, map_batches
from muster.llm.support.texts import Texts, hash_spans

SHARD_BYTES = 1 << 20

# Windows with more frequent anchors are partitioned more finely to limit skew. Rare anchors route
# by the page of one of their occurrences, which keeps copied passages contiguous. Common anchors
# route by the anchor hash, and hot anchors by each window's own hash.
PAGE_BYTES = 1024
COMMON_ANCHOR_COUNT = 256
HOT_ANCHOR_COUNT = 4096

_MAX_DOC_ID = np.iinfo(np.int64).max
_PASSAGES_SCHEMA = "route long, block long, start long, doc_id long, passage binary"
_DUPLICATES_SCHEMA = "block long, start long, n_windows long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES // 2,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in an earlier document.

    Documents are ordered by ascending ``doc_id``, nulls last. Substrings are matched against the
    original input, may overlap, and never span documents. Duplicates within a document, or between
    rows with the same id, are kept. Null text is treated as empty, and texts of any length are
    processed in full. Other columns are ignored. Empty input gives empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        min_length: Minimum duplicate length in UTF-8 bytes; must be at least 2.
        block_bytes: Bytes of text a task reads at a time. Does not affect the result.
        shard_bytes: Approximate bytes of text per suffix array. Does not affect the result.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans
        (end-exclusive), and the ``kept`` bytes. A span boundary may split a multi-byte character.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    corpus = Corpus.of(docs, block_bytes)
    tally = DistributedCounter(corpus.n_blocks)
    answers = tally.answers(corpus, partial(_anchor_occurrences, min_length))
    passages = corpus.map_with(
        answers,
        partial(_extract_candidate_passages, min_length, tally),
        _PASSAGES_SCHEMA,
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_shard_duplicates(min_length, shard)
            for shard in _iter_shards(batches, shard_bytes)
        )

    partitioned = passages.repartition("route").sortWithinPartitions("route", "doc_id")
    duplicates = map_batches(partitioned, find_duplicates, _DUPLICATES_SCHEMA)
    return corpus.map_with(
        duplicates, partial(_remove_duplicate_spans, min_length), _RESULT_SCHEMA
    )


def _anchor_occurrences(window: int, block: Block) -> Occurrences:
    runs = find_anchor_runs(block.texts, window)
    pages = (block.lot() + runs.starts // PAGE_BYTES).astype(np.uint32)
    return Occurrences(runs.hashes, labels=pages)


def _extract_candidate_passages(
    window: int, tally: DistributedCounter, block: Block, answers: pa.Table
) -> Columns:
    """Return a block's candidate duplicate passages, each with its shard routing key."""
    data = block.texts.data
    runs = find_anchor_runs(block.texts, window)
    counts, pages = tally.totals(runs.hashes, answers)
    is_local_duplicate = np.zeros(len(data), bool)
    is_local_duplicate[_find_block_duplicates(window, block, runs)[0]] = True

    n_candidates = np.where(counts > 1, runs.lengths, 0)
    windows = concat_ranges(runs.starts, n_candidates)
    keep_mask = ~is_local_duplicate[windows]
    windows = windows[keep_mask]
    routes = np.repeat(
        np.where(counts > COMMON_ANCHOR_COUNT, runs.hashes, pages), n_candidates
    )[keep_mask]
    is_hot = np.repeat(counts > HOT_ANCHOR_COUNT, n_candidates)[keep_mask]
    routes[is_hot] = hash_spans(data, windows[is_hot], window)

    first_indices, n_windows = _find_consecutive_runs(windows, routes)
    starts = windows[first_indices]
    return {
        "route": routes[first_indices].view(np.int64),
        "block": np.full(len(starts), block.number),
        "start": starts,
        "doc_id": _ids(block)[block.texts.rows_at(starts)],
        "passage": _extract_substrings(data, starts, n_windows + window - 1).to_arrow(),
    }


def _find_block_duplicates(
    window: int, block: Block, runs: AnchorRuns
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of a block's duplicate windows and of their earliest occurrences."""
    _, inverse, counts = np.unique(runs.hashes, return_inverse=True, return_counts=True)
    is_repeated = counts[inverse] > 1
    run_starts = runs.starts[is_repeated]
    run_lengths = runs.lengths[is_repeated]
    ranks = np.unique(_ids(block), return_inverse=True)[1][
        block.texts.rows_at(run_starts)
    ]

    duplicates = [np.zeros(0, np.int64)]
    originals = [np.zeros(0, np.int64)]
    for batch in batch_slices(lengths_to_offsets(run_lengths), SHARD_BYTES):
        windows = concat_ranges(run_starts[batch], run_lengths[batch])
        first_indices, n_windows = _find_consecutive_runs(windows)
        passages = _extract_substrings(
            block.texts.data, windows[first_indices], n_windows + window - 1
        )
        sort_keys = (np.repeat(ranks[batch], run_lengths[batch]) << 32) | windows
        earliest = (
            _min_over_equal_windows(window, passages.to_arrow(), sort_keys) & 0xFFFFFFFF
        )
        duplicates.append(windows[earliest != windows])
        originals.append(earliest[earliest != windows])
    return np.concatenate(duplicates), np.concatenate(originals)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Split passages, sorted by route and document id, into shards at route boundaries.

    A route can exceed one shard, e.g. when every block emits the same window. It then continues in
    the next shard, preceded by the earliest copy of each distinct passage seen so far.
    """
    pending = []
    for batch in batches:
        passages = pa.concat_tables([*pending, pa.table(batch)])
        route_offsets = run_offsets(passages["route"].to_numpy())
        byte_offsets = lengths_to_offsets(
            pc.binary_length(passages["passage"]).to_numpy()
        )
        shards = [
            passages[route_offsets[route_slice.start] : route_offsets[route_slice.stop]]
            for route_slice in batch_slices(byte_offsets[route_offsets], shard_bytes)
        ]
        *complete, last = shards
        yield from complete
        if pc.sum(pc.binary_length(last["passage"])).as_py() > shard_bytes:
            yield last
            last = last.take(pc.index_in(last["passage"].unique(), last["passage"]))
        pending = [last]
    yield from pending


def _find_shard_duplicates(window: int, shard: pa.Table) -> Columns:
    """Return the runs of windows in a shard that also occur in a document with a smaller id."""
    passages = shard["passage"].combine_chunks()
    n_windows = pc.binary_length(passages).to_numpy() - window + 1
    doc_ids = np.repeat(shard["doc_id"].to_numpy(), n_windows)
    is_duplicate = _min_over_equal_windows(window, passages, doc_ids) < doc_ids
    windows = concat_ranges(shard["start"].to_numpy(), n_windows)[is_duplicate]
    block_ids = np.repeat(shard["block"].to_numpy(), n_windows)[is_duplicate]
    first_indices, lengths = _find_consecutive_runs(windows, block_ids)
    return {
        "block": block_ids[first_indices],
        "start": windows[first_indices],
        "n_windows": lengths,
    }


def _min_over_equal_windows(
    window: int, passages: pa.Array, values: np.ndarray
) -> np.ndarray:
    """For each window in the passages, return the minimum of ``values`` over all equal windows."""
    encoded = passages.dictionary_encode()
    distinct = Texts.from_arrow(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    positions = concat_ranges(
        distinct.offsets[indices], np.diff(distinct.offsets)[indices] - window + 1
    )
    classes = prefix_classes(distinct.data, window)[positions].astype(np.int64)
    min_by_class = np.full(len(distinct.data), _MAX_DOC_ID)
    np.minimum.at(min_by_class, classes, values)
    return min_by_class[classes]


def _remove_duplicate_spans(window: int, block: Block, repeats: pa.Table) -> Columns:
    texts, doc_ids = block.texts, _ids(block)
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[
        concat_ranges(repeats["start"].to_numpy(), repeats["n_windows"].to_numpy())
    ] = True
    local_duplicates, originals = _find_block_duplicates(
        window, block, find_anchor_runs(texts, window)
    )
    is_later = (
        doc_ids[texts.rows_at(local_duplicates)] > doc_ids[texts.rows_at(originals)]
    )
    is_duplicate[local_duplicates] = is_later | is_duplicate[originals]

    windows = np.flatnonzero(is_duplicate)
    first_indices, n_windows = _find_consecutive_runs(windows)
    starts = windows[first_indices]
    ends = windows[first_indices] + n_windows + window - 1
    rows = texts.rows_at(starts)
    merge_offsets = run_offsets(rows, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[merge_offsets[:-1]]
    ends = ends[merge_offsets[1:] - 1]
    rows = rows[merge_offsets[:-1]]

    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    n_bytes = np.diff(texts.offsets)
    doc_starts = texts.offsets[rows]
    kept_bytes = np.delete(texts.data, concat_ranges(starts, ends - starts))
    return {
        "doc_id": block.fields["doc_id"].combine_chunks(),
        "n_bytes": n_bytes,
        "removed": to_structs(
            span_offsets, start=starts - doc_starts, end=ends - doc_starts
        ),
        "kept": Texts(
            kept_bytes,
            lengths_to_offsets(n_bytes - segment_sums(ends - starts, span_offsets)),
        ).to_arrow(),
    }


def _ids(block: Block) -> np.ndarray:
    return block.fields["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _find_consecutive_runs(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and length of each run of consecutive positions with equal keys."""
    offsets = run_offsets(positions - np.arange(len(positions)), *keys)
    return offsets[:-1], np.diff(offsets)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Texts:
    return Texts(data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))
