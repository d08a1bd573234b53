"""Tests for the toxicity classifier's held-out accuracy.

The texts are synthetic, and the insults and groups they mention are fictional.
"""

import random

import numpy as np
import pytest

from muster.llm import toxicity
from muster.llm.kernels.factorization import FactorizationMachine, FitConfig, SparseRows
from tests.llm.corpora import documents, create_df, generate_text, words
from tests.support.results import assert_rows_equal

LABELS_SCHEMA = "doc_id long, toxic int"


def test_gradient_matches_finite_differences():
    model = FactorizationMachine(np.random.default_rng(0).normal(size=(5, 3)))
    rows = SparseRows(
        np.array([0, 2, 3, 1, 2]), np.array([1, 0.5, 2, 1, 1]), np.array([0, 3, 3, 5])
    )
    labels = np.array([1, 0, 0])

    def log_loss(parameters):
        probabilities = FactorizationMachine(parameters).probabilities(rows)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    deltas = 1e-6 * np.eye(15).reshape(15, 5, 3)
    numerical_grad = [
        (log_loss(model.parameters + delta) - log_loss(model.parameters)) / 1e-6
        for delta in deltas
    ]
    assert np.allclose(
        model.gradient(rows, labels, np.ones(3)).ravel(), numerical_grad, atol=1e-4
    )


def test_learns_word_interactions_that_linear_model_cannot(spark):
    rng, rows, label_by_id = random.Random(0), [], {}
    for doc_id in range(1_200):
        # XOR-style labels: each adjective is toxic for one group and benign for the other.
        adjective = rng.choice(["rusty", "soft"])
        group = rng.choice(["robots", "teddies"])
        rows.append(
            (doc_id, " ".join(rng.sample([adjective, group, *words(rng, 8)], 10)))
        )
        label_by_id[doc_id] = int((adjective == "rusty") == (group == "robots"))
    docs_df = documents(spark, rows)
    labels_df = create_df(spark, list(label_by_id.items())[:900], LABELS_SCHEMA)

    def compute_held_out_accuracy(fit_config):
        scored_df = (
            toxicity.fit(docs_df, labels_df, fitting=fit_config)
            .score(docs_df)
            .where("doc_id >= 900")
        )
        return np.mean(
            [
                (row.score >= 0.5) == label_by_id[row.doc_id]
                for row in scored_df.collect()
            ]
        )

    assert compute_held_out_accuracy(FitConfig()) > 0.97
    assert compute_held_out_accuracy(FitConfig(n_factors=0)) < 0.65


def test_drops_toxic_documents_and_keeps_benign_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 60) + " Blockhead!" * (n % 8 == 0)) for n in range(400)
    ]
    long_text = generate_text(rng, 20_000)
    edge_cases = [
        (None, None),
        (-1, ""),
        (-2, long_text),
        (-8, long_text + " blockheads" * 200),
        rows[0],
        rows[1],
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (8, 0),
        (999, 1),
    ]
    docs_df = documents(spark, rows + edge_cases)
    filtered_df = toxicity.fit(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), max_examples=250
    ).drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [
        (doc_id, "extra")
        for doc_id, _ in rows + edge_cases
        if doc_id is None or doc_id % 8
    ]
    assert_rows_equal(filtered_df, expected, "doc_id score")


@pytest.mark.parametrize("rows", [[], [(1, "a text")]])
def test_scores_are_neutral_without_training_examples(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = toxicity.fit(docs_df, create_df(spark, [], LABELS_SCHEMA)).score(
        docs_df
    )
    assert_rows_equal(scored_df, [(0.5,)] * len(rows), "score")
