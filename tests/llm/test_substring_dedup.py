"""Tests for suffix arrays and substring deduplication against brute-force references."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm.kernels.anchors import find_anchor_runs
from muster.llm.kernels.suffix_array import permuted_lcp, suffix_array
from muster.llm.substring_dedup import HOT_ANCHOR_COUNT, remove_duplicate_substrings
from muster.llm.support.texts import Texts
from tests.llm.corpora import documents, generate_text
from tests.support.results import to_multiset

REPETITIVE_BYTES = st.builds(
    lambda symbols, repeats: bytes(symbols) * repeats,
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=150),
    st.integers(1, 4),
)


@given(REPETITIVE_BYTES)
@settings(deadline=None)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [text[start:] for start in order]
    expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, [b"", *suffixes])]
    assert permuted_lcp(data, order)[order].tolist() == expected_lcp


def test_suffix_array_sorts_long_repetitive_text():
    passage = generate_text(random.Random(0), 1_500).encode()
    text = passage + b"a" * 2_000 + passage[100:] + b"ab" * 1_000
    order = suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(order) == list(range(len(text)))
    assert all(text[first:] < text[second:] for first, second in zip(order, order[1:]))


@pytest.mark.parametrize("window", [2, 7, 9, 10, 31, 50])
def test_each_window_has_one_content_defined_anchor(window):
    passage = generate_text(random.Random(1), 6_000)
    texts = Texts.of([passage, "", "x", passage[777:], "a" * 200])
    data = texts.data.tobytes()
    anchor_by_window = {}
    covered = []
    for start, length, anchor in zip(
        *(array.tolist() for array in find_anchor_runs(texts, window))
    ):
        for position in range(start, start + length):
            assert (
                anchor_by_window.setdefault(data[position : position + window], anchor)
                == anchor
            )
            covered.append(position)
    bounds = zip(texts.offsets, texts.offsets[1:])
    assert covered == [
        offset for start, end in bounds for offset in range(start, end - window + 1)
    ]


def brute_force_dedup(rows, length):
    ranked_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in ranked_docs:
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for doc_id, rank, data in ranked_docs:
        removed_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removed_mask[start : start + length] = [True] * length
        removed_runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), kept_bytes


def assert_matches_brute_force(spark, rows, length=50, **sizes):
    actual = remove_duplicate_substrings(
        documents(spark, rows), length, **sizes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in actual
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, length))


def test_removes_min_length_duplicates_from_later_documents_only(spark):
    rows = [(2, "<abcde>"), (1, "[abcde]"), (3, "(abcd)"), (4, "vwxyz vwxyz")]
    actual = {
        row.doc_id: row.kept
        for row in remove_duplicate_substrings(documents(spark, rows), 5).collect()
    }
    assert actual == {1: b"[abcde]", 2: b"<>", 3: b"(abcd)", 4: b"vwxyz vwxyz"}


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 5_000, "shard_bytes": 3_000}])
def test_handles_edge_case_documents_across_block_and_shard_sizes(spark, sizes):
    rng = random.Random(2)
    source = generate_text(rng, 30_000)
    rows = [
        (None, source[:400]),
        (None, "?" * 90),
        (None, "?" * 90),
        (70, source),
        (-5, None),
    ]
    rows += [
        (6, ""),
        (7, "ab" * 4_000),
        (8, "ba" * 4_000),
        (9, "!" * 80),
        (9, "!" * 80),
    ]
    for doc_id in rng.sample(range(10, 200), 120):
        starts = [rng.randrange(5_000) for _ in range(4)]
        excerpts = [source[start : start + rng.randint(10, 120)] for start in starts]
        rows.append((doc_id, generate_text(rng, rng.randint(0, 2)).join(excerpts * 2)))
    assert_matches_brute_force(spark, rows, **sizes)


def test_handles_hot_anchors_shared_by_many_documents(spark):
    rng = random.Random(3)
    hot_line = generate_text(rng, 12)
    common_line = generate_text(rng, 12)
    rows = [
        (
            doc_id,
            generate_text(rng, 3)
            + (hot_line if doc_id % 10 else common_line)
            + generate_text(rng, 3),
        )
        for doc_id in range(HOT_ANCHOR_COUNT + 1_000)
    ]
    assert_matches_brute_force(spark, rows, block_bytes=100_000, shard_bytes=200_000)


def test_handles_route_exceeding_shard_size(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(4)
    passage = generate_text(rng, 30)
    rows = [(doc_id, passage[rng.randrange(60) :]) for doc_id in range(60)]
    assert_matches_brute_force(spark, rows, block_bytes=500, shard_bytes=300)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_empty_documents(spark, rows):
    assert_matches_brute_force(spark, rows)
