"""Tests for the corpus queries on sample tables against SQL or plain Python references."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from muster.llm import __main__ as command_line
from muster.llm import queries, queries_sql
from muster.llm.support.subwords import tokenizer_path
from tests.llm.test_substring_dedup import brute_force_dedup as cut_by_brute_force
from tests.support.results import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(source):
    table = pq.read_table(f"{source}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "name",
    [
        "nearest_vectors",
        "benchmark_contamination",
        "archived_pages",
        "near_duplicate_groups",
    ],
)
def test_query_matches_reference_sql(spark, source, name):
    result = getattr(queries, name)(spark, source)
    assert assert_matches_sql(result, source, getattr(queries_sql, name.upper())) > 0


def test_repeated_passages(spark, source, texts):
    expected = [
        (doc_id, n_bytes, n_bytes - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, n_bytes, spans, deduplicated in cut_by_brute_force(
            texts.items(), 50
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, source), expected)


def test_language_model_scores(spark, source, texts):
    n_tokens = {
        doc_id: len(text.encode().split()) + 1 for doc_id, text in texts.items()
    }
    n_train = sum(n for doc_id, n in n_tokens.items() if assign_fold(doc_id, 5) != 1)
    expected = [
        (doc_id, assign_fold(doc_id, 5) == 1, n, n_train, True)
        for doc_id, n in n_tokens.items()
    ]
    scores = queries.language_model_scores(spark, source)
    assert_rows_equal(scores, expected, "doc_id held_out n_tokens train_tokens score<0")


def test_model_beats_unigram_baseline_on_held_out_documents(spark, large_sample):
    held_out = queries.language_model_scores(spark, large_sample).where("held_out")
    model_score, baseline_score = held_out.groupBy().sum("score", "base_score").first()
    assert model_score > baseline_score


def test_packed_pieces(spark, source, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            )
    chunks = queries.packed_pieces(spark, source)
    assert_rows_equal(chunks, expected, "doc_id piece start length ids_crc32")

    sequence_lengths = defaultdict(int)
    for chunk in chunks.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) < sum(sequence_lengths.values()) / 2048 + 2


def test_license_labels(spark, source, texts):
    label_by_name = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
    }
    label_by_name["mit license"] = "mit"
    expected = []
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 4)
        )
        matches = {
            start: label_by_name[ngram]
            for start, ngram in ngrams
            if ngram in label_by_name
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))
    assert_rows_equal(
        queries.license_labels(spark, source).drop("labels", "score"), expected
    )


def test_secret_spans(spark, source, texts):
    assignment_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    expected = []
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda x: x[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in rules)
        expected.append((doc_id, *counts, sha256(serialized_spans.encode())))
    assert_rows_equal(queries.secret_spans(spark, source).drop("spans"), expected)


def test_toxicity_predictions_on_held_out_documents(spark, large_sample):
    labels = spark.read.parquet(f"{large_sample}/labels.parquet")
    scored = (
        queries.toxicity_scores(spark, large_sample).join(labels, "doc_id").toPandas()
    )
    assert scored.held_out.tolist() == [
        assign_fold(doc_id, 3) == 1 for doc_id in scored.doc_id
    ]
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_cli_lists_queries_and_writes_result(
    spark, source, texts, tmp_path, capsys, monkeypatch
):
    with pytest.raises(SystemExit, match="0"):
        command_line.main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out

    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["benchmark_contamination", source, str(tmp_path / "result")])
    assert len(pq.read_table(tmp_path / "result")) == len(texts)
