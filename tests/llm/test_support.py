"""Tests for word tokenization and corpus-wide counts against pure Python references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from muster.llm.support.corpus import Corpus
from muster.llm.support.tally import Occurrences, DistributedCounter
from muster.llm.support.texts import WHITE_SPACE, Texts
from tests.llm.corpora import documents, generate_text
from tests.support.results import assert_rows_equal

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "É", "\x00", " ", "\v", "\x1c", "x" * 7, "y" * 64]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join) | st.none()))
def test_words_are_split_per_text_and_hashed_without_collisions(texts):
    words = Texts.of(texts).words(WHITE_SPACE)
    expected = [(text or "").encode().lower().split() for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    actual = words.to_arrow().to_pylist()
    hashes = words.hashes().tolist()
    assert actual == sum(expected, [])
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@pytest.mark.parametrize(
    ("max_fan_out", "dtype"), [(100, np.uint32), (6, np.uint64), (3, np.uint32)]
)
def test_each_block_receives_global_counts_at_any_aggregation_depth(
    spark, max_fan_out, dtype
):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 10 * doc_id)) for doc_id in range(25)]
    corpus = Corpus.of(documents(spark, rows), block_bytes=1)
    counter = DistributedCounter(corpus.n_blocks, dtype, max_fan_out)

    def extract_occurrences(block):
        hashes = block.texts.words(WHITE_SPACE).hashes()
        doc_id = block.fields["doc_id"][0].as_py()
        return Occurrences(hashes, labels=np.full(len(hashes), doc_id, np.uint32))

    def look_up_totals(block, block_totals):
        words = block.texts.words(WHITE_SPACE)
        counts, first_doc_ids = counter.totals(words.hashes(), block_totals)
        return {"word": words.to_arrow(), "n": counts, "first": first_doc_ids}

    totals_df = counter.answers(corpus, extract_occurrences)
    occurrences = [
        (word, doc_id)
        for doc_id, text in rows
        for word in text.encode().lower().split()
    ]
    counts = Counter(word for word, _ in occurrences)
    first_doc_ids = dict(reversed(occurrences))
    assert_rows_equal(
        corpus.map_with(totals_df, look_up_totals, "word binary, n long, first long"),
        [(word, counts[word], first_doc_ids[word]) for word, _ in occurrences],
    )
    assert_rows_equal(
        totals_df.agg(F.sum("n_distinct"), F.sum("n_counted")),
        [(len(counts), len(occurrences))],
    )
