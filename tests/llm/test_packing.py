"""Tests for tokenization against the reference tokenizer, and for lossless sequence packing."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from muster.llm.kernels.grouping_ga import Island, bin_count_lower_bound
from muster.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from muster.llm.support import subwords
from muster.llm.support.subwords import SubwordEncoder, subword_encoder, tokenizer_path
from muster.llm.support.texts import Texts
from tests.llm.corpora import documents, create_df, generate_text
from tests.support.results import assert_rows_equal, to_multiset

EDGE_CASE_FRAGMENTS = [
    *"aZ's.,!|<> \n\t1é̸́=\xa0İΣ語🙂\x00\x1c",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(Texts.of(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(max_examples=300, deadline=None)
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_to_lists(subword_encoder(tokenizer_path()), texts) == expected


@pytest.mark.parametrize("name", [subwords.WORD_BPE, "byte_bpe_50k.json"])
def test_encoder_handles_other_tokenizers_and_full_cache(name, monkeypatch):
    monkeypatch.setattr(subwords, "_SLOT_BITS", 6)
    monkeypatch.setattr(subwords, "_WORDS_PER_LOOKUP", 16)
    path = tokenizer_path(name)
    text = generate_text(random.Random(0), 500)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_to_lists(SubwordEncoder(path), [text, ""]) == [expected, []]


def generate_triplet_sizes(n_bins):
    """Generate sizes that exactly fill bins of 1,000 in triplets, a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, 255, n_bins)
    return rng.permutation(np.concatenate([first, second, 1_000 - first - second]))


def test_genetic_algorithm_beats_best_fit_and_keeps_packings_valid():
    sizes = generate_triplet_sizes(60)
    island = Island(sizes, 1_000, [0])
    initial_population = island.founders(6)
    population = island.evolve(initial_population, 200)
    for packing in [
        *population,
        island.crossover(initial_population[0], population[0]),
    ]:
        assert (
            0
            < np.bincount(packing, sizes).min()
            <= np.bincount(packing, sizes).max()
            <= 1_000
        )
    assert (
        bin_count_lower_bound(sizes, 1_000)
        == 60
        <= population[0].max() + 1
        < initial_population[0].max() + 1
    )


def test_lower_bound_accounts_for_unusable_capacity():
    assert bin_count_lower_bound(np.array([7, 7, 7, 4, 4]), 10) == 4
    assert bin_count_lower_bound(np.array([6, 6, 6]), 10) == 3


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randint(1, 25))) for n in range(300)]
    rows += [
        (None, None),
        (-1, ""),
        (-2, "a " * 63),
        (-3, "a " * 64),
        (-4, generate_text(rng, 9_000)),
    ]
    rows += [rows[0]] * 150
    chunks = chunk_documents(documents(spark, rows), tokenizer_path(), max_length=64)
    packed = pack_chunks(chunks, 64, EvolutionConfig(district_size=250))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }

    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed.collect()
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert to_multiset(actual) == to_multiset(expected)
    assert max(map(len, sequences.values())) == 64
    # Each of the two packing groups may add one sequence compared with a global best fit.
    (best_fit,) = Island(
        np.array([len(chunk) - 3 for chunk in expected]), 64, [0]
    ).founders(1)
    assert len(sequences) <= len(set(best_fit)) + 2


def test_handles_invalid_lengths_and_conflicting_column_names(spark):
    rows = [(length, "mine", "old") for length in (None, 0, 11, 10, 4, 4)]
    packed = pack_chunks(
        create_df(spark, rows, "length int, item string, offset string"), capacity=10
    )
    offsets = [None, None, None, 0, 0, 4]
    assert_rows_equal(
        packed,
        [(*row[:2], offset) for row, offset in zip(rows, offsets)],
        "length item offset",
    )


def test_no_documents(spark):
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(documents(spark, []), tokenizer_path()))
        ).count()
        == 0
    )
