"""Detection of licence names and notices in documents, using a positional index of rare words."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.kernels.license_index import LicenseIndex, Template, build_vocabulary
from muster.llm.license_templates import TEMPLATES
from muster.llm.support.columns import as_bytes
from muster.llm.support.tasks import Columns, annotate, map_batches, iter_text_batches
from muster.llm.support.texts import NON_ALPHANUMERIC

_FINDINGS_SCHEMA = """n_words long, licenses array<struct<
    template: int, label: string, first_word: long, last_word: long, score: double>>"""


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.8
) -> DataFrame:
    """Find all licence template matches in each document.

    The first pass computes the document frequency of each template word. The second looks up only
    each template's rarest words, and verifies candidates where enough of them occur at the expected
    relative positions. The documents are never shuffled.

    Words are ASCII-lowercased runs of letters, digits and non-ASCII characters. Null text has no
    words, and long texts are not truncated. All rows are returned, including duplicates, and empty
    input produces empty output.

    Args:
        docs: DataFrame with a ``text`` column.
        templates: Licence names and notices to match.
        min_score: Minimum IDF-weighted fraction of a notice's words that must match in order.

    Returns:
        ``docs`` with ``n_words`` and ``licenses`` added, replacing existing columns of those names.
        ``licenses`` lists matches in text order, each with the template index and label, the
        zero-based positions of the first and last word, and the score.
    """
    idf = inverse_document_frequencies(docs, build_vocabulary(templates))
    return annotate(
        docs, "text", LicenseIndex(templates, idf, min_score).scan, _FINDINGS_SCHEMA
    )


def inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute a smoothed, strictly positive IDF for each word in the vocabulary."""
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The last element holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            for _, texts in iter_text_batches(batch["text"]):
                words = texts.words(NON_ALPHANUMERIC)
                word_ids = words.numbers_in(vocabulary)
                known_positions = np.flatnonzero(word_ids < vocab_size)
                doc_word_pairs = np.unique(
                    words.rows_at(known_positions) * vocab_size
                    + word_ids[known_positions]
                )
                counts += np.append(
                    np.bincount(doc_word_pairs % vocab_size, minlength=vocab_size),
                    len(texts),
                )
        yield {"word": np.arange(vocab_size + 1), "n": counts}

    partial_counts = map_batches(
        docs.select(as_bytes("text").alias("text")),
        count_partition,
        "word long, n long",
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["word"].to_numpy(), totals["n"].to_numpy(), vocab_size + 1
    )
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))
