"""Tests for benchmark n-gram decontamination against a brute-force reference."""

import random
import re

import pytest

from muster.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import documents, create_df, generate_text
from tests.support.results import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"


def normalise_and_tokenise(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        item_tokens = normalise_and_tokenise(text)
        for start in range(max(len(item_tokens) - 12, bool(item_tokens))):
            ngram_index.setdefault(tuple(item_tokens[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = normalise_and_tokenise(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(tokens)):
            for end in range(start + 1, min(start + 13, len(tokens)) + 1):
                if item_ids := ngram_index.get(tuple(tokens[start:end])):
                    hit_positions.update(range(start, end))
                    matched_ids.update(map(str, item_ids - {None}))
        yield doc_id, len(tokens), len(hit_positions), ",".join(
            sorted(matched_ids)
        ), 0 < len(tokens) <= 20 * len(hit_positions)


@pytest.mark.parametrize("part_bytes", [1 << 20, 2_000])
def test_contamination_matches_brute_force_on_edge_cases(spark, part_bytes):
    rng = random.Random(0)
    items = [(n, generate_text(rng, rng.randint(3, 40))) for n in range(20)]
    items += [
        (20, None),
        (21, "?!"),
        (22, items[0][1]),
        items[1],
        (None, "an item without id"),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, "An item"),
        (3, "without ID"),
        (None, "AN ITEM, without_id"),
    ]
    rows += [(4, generate_text(rng, 20_000) + " " + items[5][1]), rows[-1]]
    for doc_id in range(5, 80):
        excerpts = [rng.choice(items[:20])[1].split()[rng.randrange(3) :] for _ in "ab"]
        filler = generate_text(rng, rng.choice([0, 5, 700]))
        rows.append(
            (doc_id, f"{' -- '.join(excerpts[0])} {filler}\n{' '.join(excerpts[1])}")
        )
    actual = find_contamination(
        documents(spark, rows),
        create_df(spark, items, ITEMS_SCHEMA),
        automaton_text_bytes=part_bytes,
    )
    columns = "doc_id n_words n_hit array_join(items,',') contaminated"
    assert_rows_equal(actual, brute_force_contamination(rows, items), columns)


def test_question_and_answer_hit_offsets_index_original_text(spark):
    text = "🙂 é: WHAT is  two + two? Hm… it is été, four."
    benchmark = create_df(
        spark, [(7, "what is two two", "été four")], "item_id long, q string, a string"
    )
    (row,) = find_contamination(
        documents(spark, [(1, text)]), benchmark, fields=["q", "a"]
    ).collect()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "WHAT is  two + two",
        "été, four",
    ]


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    docs = documents(
        spark, [(1, "leak " + "a " * 19), (2, "leak " + "a " * 20), (3, None)]
    )
    docs = docs.withColumnRenamed("score", "contaminated")
    clean_docs = drop_contaminated(docs, create_df(spark, [(1, "leak")], ITEMS_SCHEMA))
    assert clean_docs.columns == docs.columns
    assert_rows_equal(clean_docs, [(2, "extra"), (3, "extra")], "doc_id contaminated")


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
