"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from muster.llm.support.subwords import tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text
from tests.support.results import to_multiset


def write_tables(folder, docs, labels, benchmark):
    def write_parquet(name, rows, extra_columns=(), **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        for column in extra_columns:
            table = table.append_column(column, pa.nulls(len(table), pa.string()))
        pq.write_table(table, folder / f"{name}.parquet")

    write_parquet(
        "documents",
        docs,
        ["lang", *CONFLICTING_COLUMN_NAMES],
        doc_id=pa.int64(),
        text=pa.string(),
    )
    write_parquet("labels", labels, doc_id=pa.int64(), toxic=pa.int32())
    write_parquet("benchmark", benchmark, item_id=pa.int64(), text=pa.string())
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [(doc_id, generate_text(rng, 80)) for doc_id in range(150)]
    clean += [
        (150, None),
        (151, ""),
        (None, "no id"),
        (152, generate_text(rng, 10_000)),
    ]
    toxic = [
        (doc_id, generate_text(rng, 80) + " blockhead") for doc_id in range(200, 230)
    ]
    question = generate_text(rng, 20)
    duplicates = [clean[0], (300, clean[1][1]), (301, clean[2][1] + " and more")]
    contaminated_doc = (400, f"{generate_text(rng, 30)} {question}")
    # This is a fake password for testing.
    doc_with_secret = (500, "log in with password = madeup-madeup and wait")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean[:100] + toxic[:20]]
    source = write_tables(
        tmp_path,
        [*clean, *toxic, *duplicates, contaminated_doc, doc_with_secret],
        labels,
        [(1, question)],
    )

    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, source).orderBy("piece").collect():
        tokens_by_doc[chunk.doc_id] = tokens_by_doc.get(chunk.doc_id, ()) + tuple(
            np.frombuffer(chunk.ids, "<u4")
        )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert to_multiset(tokens_by_doc.items()) == to_multiset(
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text in [*clean, (500, "log in with <SECRET> and wait")]
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).count() == 0
