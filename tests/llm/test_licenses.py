"""Tests for license name matching against a brute-force search, and for fuzzy notice matching."""

import random

import numpy as np
import pyarrow as pa

from muster.llm.license_templates import FAMILY_NAMES, NOTICES
from muster.llm.licenses import find_licenses, inverse_document_frequencies
from tests.llm.corpora import documents, generate_text
from tests.support.results import to_multiset

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def get_license_matches(spark, texts, **options):
    rows = (
        find_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[(match.label, match.score) for match in row.licenses] for row in rows]


def test_finds_every_license_name_occurrence(spark):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "public license",
        "Apache",
        "License",
        "CC",
        "by",
        "mit",
        "é",
        "ccby",
    ]
    texts = [" ".join(rng.choices(fragments, k=n)) for n in [*range(80), 20_000]]
    rows = [*enumerate(texts), (None, None), (5, texts[5])]
    expected = []
    for doc_id, text in rows:
        words = (text or "").lower().split()
        occurrences = tuple(
            (start, name.label)
            for start in range(len(words))
            for name in FAMILY_NAMES
            if words[start : start + len(name.text.split())]
            == name.text.lower().split()
        )
        expected.append((doc_id, len(words), occurrences))
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple((match.first_word, match.label) for match in row.licenses),
        )
        for row in find_licenses(documents(spark, rows), FAMILY_NAMES).collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_each_notice_matches_only_its_own_template(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 50)}\n# {text}\n{generate_text(rng, 9)}"
        for text in NOTICE_TEXT_BY_LABEL.values()
    ]
    assert get_license_matches(spark, texts, templates=NOTICES) == [
        [(label, 1.0)] for label in NOTICE_TEXT_BY_LABEL
    ]


def test_notice_matching_tolerates_edits_outside_key_phrases(spark):
    reworded = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "all of the people")
        .replace("merge, ", "")
    )
    negated = NOTICE_TEXT_BY_LABEL["mit"].replace(
        "is hereby granted", "is hereby not granted"
    )
    fragmented = NOTICE_TEXT_BY_LABEL["mit"].replace(",", " la la la la la la la la")
    texts = [reworded, negated, fragmented, NOTICE_TEXT_BY_LABEL["isc"] * 2]
    [(label, score)], *other_matches = get_license_matches(spark, texts)
    assert label == "mit" and 0.8 <= score < 1
    assert other_matches == [[], [], [("isc", 1.0)] * 2]


def test_reports_specific_license_alongside_family(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "// SPDX-License-Identifier: MPL-2.0"]
    assert get_license_matches(spark, texts) == [
        [("cc-by-nc", 1.0), ("cc-by", 1.0)],
        [("mpl-2.0", 1.0)],
    ]


def test_idf_counts_documents_not_occurrences(spark):
    docs = documents(spark, [(1, "mit MIT mit"), (2, "mit license"), (3, None)])
    idf = inverse_document_frequencies(docs, pa.array([b"mit", b"license", b"gnu"]))
    assert np.allclose(np.expm1(idf), [4 / 3, 4 / 2, 4 / 1])


def test_no_documents(spark):
    assert get_license_matches(spark, []) == []
