"""Tests for the language model's numerics, held-out accuracy and unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from muster.llm.kernels.attention import Model, ModelConfig, Vocabulary
from muster.llm.kernels.token_classes import cluster_tokens, bucket_by_frequency
from muster.llm.language_model import TrainingConfig, score_documents
from muster.llm.support.subwords import tokenizer_path
from tests.llm.corpora import documents, generate_text

TINY_SHAPE = ModelConfig(
    window=5, stride=3, width=3, n_hidden=4, n_classes=4, n_embeddings=8, n_contexts=5
)


@pytest.fixture
def model():
    """Return a model with random float64 weights for nine token ids plus the end-of-text token."""
    pair_counts = np.random.default_rng(0).integers(
        0, 9, (TINY_SHAPE.n_embeddings, TINY_SHAPE.n_contexts)
    )
    vocabulary = Vocabulary(
        np.array([50, 0, 7, 3, 3, 1, 20, 2, 9, 4]), pair_counts, TINY_SHAPE
    )
    n_weights = len(Model.untrained(vocabulary, seed=0).weights)
    return Model(vocabulary, np.random.default_rng(0).normal(0, 0.7, n_weights))


def log_probability(model, ids):
    return model.log10_probabilities(np.array(ids, int), np.array([0, len(ids)]))[
        0
    ] * math.log(10)


def test_rare_ids_share_last_buckets():
    buckets = bucket_by_frequency(np.arange(20), n_places=16)
    assert buckets[::-1].tolist() == [*range(14), 14, 15, 14, 15, 14, 15]


def test_clusters_tokens_by_context_not_frequency():
    true_classes = [0, 0, 1, 1, 2, 0, 2, 2, 1]
    context_profiles = np.array([[9, 1, 0, 0], [0, 1, 9, 0], [0, 1, 0, 9]])
    pair_counts = context_profiles[true_classes] * np.arange(9, 0, -1)[:, None]
    classes = cluster_tokens(pair_counts, n_classes=3)
    assert len(set(classes)) == len(set(zip(classes, true_classes))) == 3


def test_tokens_with_identical_contexts_keep_separate_classes():
    pair_counts = np.array([[700, 0], [31, 0], [5, 0], [0, 0]])
    assert cluster_tokens(pair_counts, n_classes=6).tolist() == [0, 1, 2, 3]


def test_within_class_probabilities_sum_to_one(model):
    classes = model.vocabulary.classes
    probabilities = np.exp(model.vocabulary.log_shares)
    assert np.allclose(np.bincount(classes, probabilities)[classes], 1)


def test_zero_counts_give_uniform_distribution_despite_empty_classes():
    config = ModelConfig()
    vocabulary = Vocabulary(
        np.zeros(10), np.zeros((config.n_embeddings, config.n_contexts)), config
    )
    actual = log_probability(Model.untrained(vocabulary, seed=0), [3, 3, 7])
    assert actual == pytest.approx(4 * math.log(1 / 10))


def test_gradient_matches_finite_differences(model):
    ids = [0, 6, 2, 8, 1, 0, 0, 5, 3, 6]
    windows, _ = model.vocabulary.windows(np.array(ids), np.array([0, len(ids)]))
    perturbed_models = (
        Model(model.vocabulary, model.weights + delta)
        for delta in 1e-6 * np.eye(model.weights.size)
    )
    numerical_gradient = [
        (log_probability(model, ids) - log_probability(perturbed, ids)) / 1e-6
        for perturbed in perturbed_models
    ]
    assert np.allclose(
        model.gradient(windows) * windows.counted.size, numerical_gradient, atol=1e-3
    )


def test_windows_overlap_and_predict_each_token_once(model):
    vocabulary = model.vocabulary
    ids = np.array([0, 6, 2, 8, 1, 0, 3])
    windows, window_offsets = vocabulary.windows(ids, np.array([0, 0, 6, 7]))
    assert window_offsets.tolist() == [0, 1, 4, 5]
    ids_with_eos = [9, 0, 6, 2, 8, 1, 0, 9, 3, 9]
    assert (
        windows.targets[windows.counted].tolist()
        == vocabulary.classes[ids_with_eos].tolist()
    )
    assert (
        windows.inputs[1:3] == vocabulary.rows[[[9, 9, 9, 0, 6], [0, 6, 2, 8, 1]]]
    ).all()


def test_predictions_do_not_depend_on_future_tokens(model):
    windows, _ = model.vocabulary.windows(np.array([0, 6]), np.array([0, 2]))
    first_two = windows._replace(counted=np.array([[True, True, False]]))
    last_token_changed = first_two._replace(
        inputs=np.append(windows.inputs[:, :-1], [[3]], axis=1)
    )
    assert np.allclose(model.gradient(first_two), model.gradient(last_token_changed))


def test_batch_scores_match_individual_scores(model):
    texts = [[0, 6, 2, 8], [], [1] * 5_000, [0, 6, 2, 8]]
    batch_scores = model.log10_probabilities(
        np.array(sum(texts, [])), np.array([0, 4, 4, 5_004, 5_008])
    )
    assert np.allclose(
        batch_scores * math.log(10), [log_probability(model, ids) for ids in texts]
    )


def test_learned_word_order_generalizes_to_held_out_texts(spark):
    rng = random.Random(0)
    # Predicting the word after "and" requires the context from two positions back.
    phrases = ["salt and pepper", "night and day", "cats and dogs", "black and white"]
    rows = [(n, " ".join(rng.choices(phrases, k=40))) for n in range(420)]
    rows += [
        (n + 100, " ".join(rng.sample(text.split(), 120))) for n, text in rows[400:]
    ]
    scored = score_documents(
        documents(spark, rows),
        tokenizer_path(),
        F.col("doc_id") >= 400,
        training=TrainingConfig(batch_tokens=128),
        block_bytes=20_000,
    )
    by_id = {row.doc_id: row for row in scored.where("held_out").collect()}
    for doc_id in range(400, 420):
        ordered = by_id[doc_id]
        shuffled = by_id[doc_id + 100]
        assert ordered.base_score == pytest.approx(shuffled.base_score)
        assert (
            shuffled.score
            < ordered.base_score
            < 80 * math.log10(1 / 4)
            < ordered.score
            < 0
        )


@pytest.mark.parametrize("held_out", ["doc_id % 3 = 1", "true"])
def test_unigram_baseline_counts_all_training_words(spark, held_out):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randint(0, 80))) for n in range(60)]
    rows += [
        (None, "A\va"),
        (60, None),
        (61, "x" * 500),
        (62, generate_text(rng, 20_000)),
        rows[3],
    ]
    docs = documents(spark, rows)
    scored = score_documents(
        docs, tokenizer_path(), F.expr(held_out), block_bytes=3_000
    ).collect()

    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None] for doc_id, text in rows
    }
    counts = Counter(
        token for row in scored if not row.held_out for token in tokens[row.doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert len(scored) == len(rows)
    for row in scored:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row.held_out == (held_out == "true" or (row.doc_id or 0) % 3 == 1)
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert -math.inf < row.score < 0


def test_no_documents(spark):
    assert (
        score_documents(documents(spark, []), tokenizer_path(), F.lit(False)).count()
        == 0
    )
