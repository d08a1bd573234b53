"""Document toxicity scoring with a factorization machine over hashed terms.

A term is a word or its stem, identified by a 64-bit hash. The model uses two kinds of terms. *Cues*
correlate with the label on their own. *Context* terms are selected by frequency alone, but may
contribute through pairwise interactions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.kernels.factorization import FactorizationMachine, FitConfig, SparseRows
from muster.llm.support.arrays import (
    from_binary,
    offsets_to_parent_indices,
    run_offsets,
    to_binary,
)
from muster.llm.support.columns import as_bytes
from muster.llm.support.tasks import Columns, annotate, map_batches, iter_text_batches
from muster.llm.support.texts import NON_ALPHANUMERIC, Texts, hash_spans
from muster.scaling.joins import broadcast_if_small
from muster.storage.scratch import materialize, workspace

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000

_STEM_BYTES = 6
# Minimum G statistic for a term to count as a cue (p < 0.0001).
_MIN_G_STATISTIC = 15.2
# Prior scale of the linear weights for cues and for context terms.
_CUE_SPREAD = 8.0
_CONTEXT_SPREAD = 0.5


@dataclass(frozen=True)
class Terms:
    """A model's feature hashes: ``n_cues`` cues followed by the context terms."""

    hashes: np.ndarray
    n_cues: int

    def rows(self, texts: Texts) -> SparseRows:
        """Return each text's sparse features, the square roots of its normalized term counts.

        Cue and context features each have an L2 norm of at most 1. Cue values decay only slowly
        with text length, so toxic words still contribute in long texts.
        """
        hashes, text_indices, n_words = hashed_terms(texts)
        features = pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
        packed_keys, counts = np.unique(
            ((text_indices << 32) | features)[features >= 0], return_counts=True
        )
        rows = packed_keys >> 32
        features = packed_keys.astype(np.int32)
        is_cue = features < self.n_cues
        cue_totals = (
            np.bincount(rows, counts * is_cue, len(texts)) + np.sqrt(n_words) / 16
        )
        values = np.sqrt(counts / np.where(is_cue, cue_totals[rows], n_words[rows]))
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return SparseRows(features, values.astype(np.float32), offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its vocabulary; a few hundred kilobytes at most."""

    terms: Terms
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column ranging from 0 to 1, replacing any existing one.

        The score depends only on the full ``text``, so duplicate rows get the same score. A null
        text is treated as empty and scores like a text with no known terms. Empty input produces
        empty output.
        """

        def score_batch(texts: Texts) -> Columns:
            return {"score": self.machine.probabilities(self.terms.rows(texts))}

        return annotate(docs, "text", score_batch, "score double")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.where(F.col("score") < threshold).select("row.*")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_cues: int = 4096,
    n_context_terms: int = 256,
    fitting: FitConfig = FitConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Labels with a null id or value are ignored. An id with conflicting labels is treated as toxic,
    and an id with multiple texts is deduplicated to one example. With no examples, every score is
    0.5.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``toxic`` columns.
        max_examples: Maximum number of labelled documents to train on, sampled by id hash. Terms
            are counted in Spark, and only the sparse feature rows are collected to the driver.
        max_cues: Maximum number of terms to select by association with the label, strongest first.
        n_context_terms: Number of most frequent non-cue terms to select.
        fitting: Model size and training hyperparameters.
    """
    with workspace(docs.sparkSession):
        examples = materialize(
            _build_training_examples(docs, labels, max_examples), "examples"
        )
        terms = _select_terms(examples, max_cues, n_context_terms)

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row_slice, texts in iter_text_batches(batch["text"]):
                    features, values, offsets = terms.rows(texts)
                    yield {
                        "doc_id": batch["doc_id"][row_slice],
                        "toxic": batch["toxic"][row_slice],
                        "features": to_binary(features, offsets),
                        "values": to_binary(values, offsets),
                    }

        schema = "doc_id long, toxic int, features binary, values binary"
        table = map_batches(examples, featurize, schema).toArrow().sort_by("doc_id")
    features, offsets = from_binary(table["features"], np.int32)
    rows = SparseRows(features, from_binary(table["values"], np.float32)[0], offsets)
    prior_scales = np.where(
        np.arange(len(terms.hashes)) < terms.n_cues, _CUE_SPREAD, _CONTEXT_SPREAD
    )
    model = FactorizationMachine.fit(
        rows, table["toxic"].to_numpy(), prior_scales, fitting
    )
    return ToxicityModel(terms, model)


def hashed_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word and the stem of every long word.

    Returns:
        The term hashes, the text index of each hash, and the word count of each text.
    """
    words = texts.words(NON_ALPHANUMERIC)
    is_long = words.ends - words.starts > _STEM_BYTES
    stem_hashes = ~hash_spans(words.data, words.starts[is_long], _STEM_BYTES)
    hashes = np.append(words.hashes(), stem_hashes)
    text_indices = offsets_to_parent_indices(words.offsets)
    return (
        hashes.view(np.int64),
        np.append(text_indices, text_indices[is_long]),
        np.diff(words.offsets),
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    sampled_labels = (
        typed_labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = texts.join(
        broadcast_if_small(materialize(sampled_labels, "labels")), "doc_id"
    )
    return labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _select_terms(examples: DataFrame, max_cues: int, n_context_terms: int) -> Terms:
    """Select terms with a G-test of each term's toxic document rate against the all-term rate."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"], 4 << 20):
                hashes, text_indices, _ = hashed_terms(texts)
                terms, term_indices = np.unique(hashes, return_inverse=True)
                packed_keys = np.sort((term_indices << 32) | text_indices)
                packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
                is_toxic = batch["toxic"][row_slice].to_numpy()[
                    packed_keys & 0xFFFFFFFF
                ]
                n_toxic = np.bincount(packed_keys >> 32, is_toxic)
                yield {
                    "term": terms,
                    "n": np.bincount(packed_keys >> 32),
                    "n_toxic": n_toxic,
                }

    partial_counts = map_batches(
        examples, count_doc_frequencies, "term long, n long, n_toxic long"
    )
    totals = F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    counts = materialize(
        partial_counts.groupBy("term").agg(*totals).where("n > 1"), "terms"
    )
    n_all, n_all_toxic = counts.agg(*totals).fillna(0).first()
    base_rate = (n_all_toxic + 0.5) / (n_all + 1)

    n, n_toxic = F.col("n"), F.col("n_toxic")
    g_statistic = 2 * (
        _g_test_term(n_toxic, n * base_rate)
        + _g_test_term(n - n_toxic, n * (1 - base_rate))
    )
    is_cue = g_statistic >= _MIN_G_STATISTIC
    cues = _top_terms(counts.where(is_cue), g_statistic, max_cues)
    return Terms(
        np.append(cues, _top_terms(counts.where(~is_cue), n, n_context_terms)),
        len(cues),
    )


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)


def _top_terms(counts: DataFrame, score: Column, n_terms: int) -> np.ndarray:
    return (
        counts.orderBy(score.desc(), "term").limit(n_terms).toArrow()["term"].to_numpy()
    )
