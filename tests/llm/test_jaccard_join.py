"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from muster.llm import jaccard_join
from muster.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from muster.llm.kernels.overlap import hamming_lower_bound, overlaps_by
from tests.llm.corpora import documents, generate_text, words
from tests.support.results import assert_rows_equal

SMALL_SETS = st.sets(st.integers(0, 40))


@given(SMALL_SETS, SMALL_SETS)
def test_suffix_filter_has_no_false_negatives(left, right):
    arrays = [np.array(sorted(members), np.int64) for members in (left, right)]
    assert hamming_lower_bound(*map(memoryview, arrays)) <= len(left ^ right)
    assert overlaps_by(*arrays, len(left & right))
    assert not overlaps_by(*arrays, len(left & right) + 1)


def brute_force_jaccard(rows, n_words, percent):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - n_words + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + n_words]) for start in starts}
        )
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None)


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


@pytest.mark.parametrize(("n_words", "percent"), [(4, 85), (2, 50)])
def test_groups_match_brute_force_on_duplicates_edit_chains_and_edge_cases(
    spark, n_words, percent
):
    rng = random.Random(percent)
    long_text = generate_text(rng, 20_000)
    texts = [None, "", " \t\n", "a b", "A\vB", "a b c", "É", "é", long_text]
    texts.append(apply_random_edits(rng, long_text, 100))
    for _ in range(6):
        base_text = generate_text(rng, rng.randint(20, 120))
        texts += [
            apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(25)
        ]
        texts.append(generate_text(rng, 100))
        for _ in range(25):
            texts.append(
                apply_random_edits(rng, texts[-1], (100 - percent) ** 2 // 100)
            )
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    rows += [
        rows[20],
        (None, texts[30]),
        (None, "all alone"),
        (rows[40][0], "the same id"),
    ]

    groups = find_similarity_groups(
        documents(spark, rows), n_words, percent / 100, block_bytes=40_000
    )
    assert_rows_equal(
        groups,
        brute_force_jaccard(rows, n_words, percent),
        "doc_id n_shingles component_id",
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (1, "a b c"),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, [*rows, (None, "x"), (None, "X"), (None, "e d c b a")])
    deduplicated = drop_near_duplicates(docs, n_words=1, threshold=0.8)
    assert deduplicated.columns == docs.columns
    expected = [(2, "a b c d e"), (1, "a b c"), (4, None), (5, None), (None, "x")]
    assert_rows_equal(deduplicated, expected, "doc_id lower(text)")


def test_no_documents(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    base_text = generate_text(rng, 150)
    rows = [(n, apply_random_edits(rng, base_text, 1 + n % 6)) for n in range(600)]
    rows.append((600, base_text[: len(base_text) // 2]))
    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    groups = find_similarity_groups(documents(spark, rows), 4, 0.85)
    assert_rows_equal(
        groups, brute_force_jaccard(rows, 4, 85), "doc_id n_shingles component_id"
    )
    assert sum(pair_counts) < 5 * len(rows)
