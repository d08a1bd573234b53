"""Document scoring with language models trained on the corpus itself.

The main model is a causal self-attention network over subword ids. It is fitted on all training
documents with parameter averaging: in each round, every task trains a local replica on its own
blocks, and Spark averages the replicas' weights. A word unigram model serves as a baseline.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.kernels.adam import Adam
from muster.llm.kernels.attention import Model, ModelConfig, Vocabulary
from muster.llm.kernels.token_classes import bucket_by_frequency
from muster.llm.support.arrays import batch_slices, segment_sums
from muster.llm.support.corpus import BLOCK_BYTES, BLOCK_SCHEMA, Block, Corpus
from muster.llm.support.subwords import subword_encoder
from muster.llm.support.tally import Occurrences, DistributedCounter
from muster.llm.support.tasks import Columns, map_batches
from muster.llm.support.texts import WHITE_SPACE, Texts
from muster.storage.scratch import materialize

_TOKENS_PER_BATCH = 1 << 19
_WARM_UP_STEPS = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the attention model.

    Args:
        round_ends: Cumulative fraction of blocks processed after each round. Replicas diverge
            fastest at the start, so early rounds are short.
        first_rate: Initial learning rate, halved after each round that has training documents.
        n_epochs: Number of passes over the training documents.
        batch_tokens: Number of tokens per optimiser step.
        seed: Random seed for weight initialisation and window shuffling.
    """

    round_ends: tuple[float, ...] = (0.05, 0.3, 1.0)
    first_rate: float = 0.02
    n_epochs: int = 1
    batch_tokens: int = 2048
    seed: int = 0


def score_documents(
    docs: DataFrame,
    tokenizer: str,
    held_out: Column,
    *,
    model_config: ModelConfig = ModelConfig(),
    training: TrainingConfig = TrainingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train both models on the documents that are not ``held_out``, and score all documents.

    Null text is treated as empty, so only its end-of-sequence (EOS) token is scored. Long texts are
    not truncated. A null ``held_out`` is treated as false. Rows with null or duplicate ids are still
    used for training and scored, and identical texts get the same score up to rounding. Without
    training documents, all tokens are equally likely. Other columns are ignored, and empty input
    produces empty output. As with any stochastic training, the attention model depends slightly on
    input partitioning; the baseline does not.

    Returns:
        ``doc_id``, ``held_out``, the columns of :func:`unigram_scores`, ``score`` (the attention
        model's log10 probability of the text) and ``n_subwords`` (including EOS).
    """
    corpus = Corpus.of(docs, block_bytes, held_out=F.coalesce(held_out, F.lit(False)))
    tokens = tokenize(corpus, tokenizer)
    model = train(tokens, subword_encoder(tokenizer).n_ids, model_config, training)
    return (
        unigram_scores(corpus)
        .join(attention_scores(tokens, model), "row_id")
        .drop("row_id")
    )


def tokenize(corpus: Corpus, tokenizer: str) -> Corpus:
    """Replace each text with its token ids serialized as bytes, preserving the corpus blocks."""

    def encode_block(block: Block) -> Columns:
        ids, offsets = subword_encoder(tokenizer).encode(block.texts)
        fields = block.fields.replace_schema_metadata({"dtype": ids.dtype.str})
        encoded = Texts(ids.view(np.uint8), offsets * ids.itemsize)
        return Block(block.number, encoded, fields).packed()

    return Corpus.store(corpus.map(encode_block, BLOCK_SCHEMA))


def train(
    tokens: Corpus, vocab_size: int, model_config: ModelConfig, training: TrainingConfig
) -> Model:
    """Fit the attention model. The driver collects only fixed-size counts and averaged weights."""
    model = Model.untrained(
        _vocabulary(tokens, vocab_size, model_config), training.seed
    )
    learning_rate = training.first_rate
    for epoch in range(training.n_epochs):
        hash_fraction = F.pmod(F.xxhash64("block", F.lit(epoch)), F.lit(1 << 20)) / (
            1 << 20
        )
        for lower, upper in pairwise((0.0, *training.round_ends)):
            blocks = tokens.blocks.where(
                (hash_fraction >= lower) & (hash_fraction < upper)
            )
            if updated_model := _train_round(blocks, model, learning_rate, training):
                model = updated_model
                learning_rate = learning_rate / 2
    return model


def attention_scores(tokens: Corpus, model: Model) -> DataFrame:
    """Return ``row_id``, ``score`` and ``n_subwords`` for each document."""

    def score_block(block: Block) -> Columns:
        ids, offsets = _ids(block)
        scores = [
            model.log10_probabilities(*token_batch)
            for token_batch in _iter_token_batches(ids, offsets)
        ]
        return {
            "row_id": block.row_ids(),
            "score": np.concatenate(scores),
            "n_subwords": np.diff(offsets) + 1,
        }

    return tokens.map(score_block, "row_id long, score double, n_subwords long")


def unigram_scores(corpus: Corpus) -> DataFrame:
    """Score each document with a word unigram model, using additive smoothing of 0.5.

    Words are split on ASCII whitespace, ASCII-lowercased and identified by a 64-bit hash. Each text
    ends with an EOS token. All unseen words share a single out-of-vocabulary entry.

    Returns:
        ``row_id``, ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens`` (the corpus-wide total) and ``base_score`` (a log10 probability).
    """

    def extract_words(block: Block) -> Occurrences:
        words = block.texts.words(WHITE_SPACE)
        return Occurrences(
            words.hashes(), np.repeat(_is_training(block), np.diff(words.offsets))
        )

    counter = DistributedCounter(corpus.n_blocks, np.uint64)
    word_counts = materialize(counter.answers(corpus, extract_words), "word-counts")
    n_distinct, n_words = (
        word_counts.agg(F.sum("n_distinct"), F.sum("n_counted")).fillna(0).first()
    )
    docs_per_block = corpus.map(
        lambda block: {"n": [_is_training(block).sum()]}, "n long"
    )
    n_eos = docs_per_block.agg(F.sum("n")).first()[0] or 0
    n_train_tokens = n_words + n_eos
    log_total = np.log10(n_train_tokens + 0.5 * (n_distinct + (n_eos > 0) + 1))

    def score_block(block: Block, block_counts: pa.Table) -> Columns:
        words = block.texts.words(WHITE_SPACE)
        counts = counter.totals(words.hashes(), block_counts).counts
        n_tokens = np.diff(words.offsets) + 1
        log_counts = segment_sums(np.log10(counts + 0.5), words.offsets) + np.log10(
            n_eos + 0.5
        )
        return {
            "row_id": block.row_ids(),
            "doc_id": block.fields["doc_id"].combine_chunks(),
            "held_out": ~_is_training(block),
            "n_tokens": n_tokens,
            "n_known": segment_sums(counts > 0, words.offsets) + (n_eos > 0),
            "train_tokens": np.full(len(n_tokens), n_train_tokens),
            "base_score": log_counts - n_tokens * log_total,
        }

    schema = """row_id long, doc_id long, held_out boolean, n_tokens long, n_known long,
        train_tokens long, base_score double"""
    return corpus.map_with(word_counts, score_block, schema)


def _vocabulary(
    tokens: Corpus, vocab_size: int, model_config: ModelConfig
) -> Vocabulary:
    counts = _count_token_pairs(tokens, vocab_size, vocab_size + 1, lambda _, ids: ids)
    rows, contexts = (
        bucket_by_frequency(counts, n)
        for n in (model_config.n_embeddings, model_config.n_contexts)
    )

    def get_bigram_bins(prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return rows.take(ids) * model_config.n_contexts + contexts.take(prev_ids)

    pair_counts = _count_token_pairs(
        tokens,
        vocab_size,
        model_config.n_embeddings * model_config.n_contexts,
        get_bigram_bins,
    )
    return Vocabulary(
        counts, pair_counts.reshape(-1, model_config.n_contexts), model_config
    )


def _count_token_pairs(
    tokens: Corpus,
    eos_id: int,
    n_bins: int,
    bin_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Count training tokens, including EOS, in the bins given by ``bin_fn(prev_ids, ids)``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_bins, np.int64)
        for block in Block.each_of(batches):
            stream = np.insert(*_training_ids(block), eos_id)
            counts += np.bincount(bin_fn(stream[:-1], stream[1:]), minlength=n_bins)
        yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(tokens.blocks, count_partition, "cell int, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), n_bins)


def _train_round(
    blocks: DataFrame,
    global_model: Model,
    learning_rate: float,
    training: TrainingConfig,
) -> Model | None:
    """Train one replica per task and return their step-weighted average, or None if no steps ran."""
    batch_size = max(1, training.batch_tokens // global_model.shape.stride)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = Model(global_model.vocabulary, global_model.weights.copy())
        optimiser = Adam(model.weights)
        for block in Block.each_of(batches):
            rng = np.random.default_rng([training.seed, block.number])
            for token_batch in _iter_token_batches(*_training_ids(block)):
                windows, _ = model.vocabulary.windows(*token_batch)
                order = rng.permutation(len(windows.inputs))
                for rows in np.array_split(order, -(-len(order) // batch_size)):
                    warmup_factor = min(1, (optimiser.n_steps + 1) / _WARM_UP_STEPS)
                    optimiser.step(
                        model.gradient(windows.select(rows)),
                        learning_rate * warmup_factor,
                    )
                    model.clip()
        if optimiser.n_steps:
            weight_indices = np.arange(len(model.weights))
            n_steps = np.full_like(weight_indices, optimiser.n_steps)
            yield {"place": weight_indices, "weight": model.weights, "n_steps": n_steps}

    replica_weights = map_batches(
        blocks, train_partition, "place long, weight double, n_steps long"
    )
    weighted_mean = F.sum(F.col("weight") * F.col("n_steps")) / F.sum("n_steps")
    averaged = (
        replica_weights.groupBy("place").agg(weighted_mean.alias("weight")).toArrow()
    )
    weights = averaged.sort_by("place")["weight"].to_numpy().astype(np.float32)
    return Model(global_model.vocabulary, weights) if len(weights) else None


def _is_training(block: Block) -> np.ndarray:
    return ~block.fields["held_out"].to_numpy()


def _ids(block: Block) -> tuple[np.ndarray, np.ndarray]:
    ids = block.texts.data.view(block.fields.schema.metadata[b"dtype"].decode())
    return ids, block.texts.offsets // ids.itemsize


def _training_ids(block: Block) -> tuple[np.ndarray, np.ndarray]:
    (ids, offsets), is_training = _ids(block), _is_training(block)
    lengths = np.diff(offsets)
    return ids[np.repeat(is_training, lengths)], np.append(
        0, np.cumsum(lengths[is_training])
    )


def _iter_token_batches(
    ids: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in batch_slices(offsets, _TOKENS_PER_BATCH):
        bounds = offsets[rows.start : rows.stop + 1]
        yield ids[bounds[0] : bounds[-1]], bounds - bounds[0]
