"""Tests for secret detection against Python's ``re`` module. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from muster.llm.trigram_index import (
    ANY_TEXT,
    build_postings,
    intersect_postings,
    build_trigram_query,
)
from tests.llm.corpora import documents
from tests.support.results import assert_rows_equal, to_multiset

# Fake test data: one credential of each kind, plus near misses.
FRAGMENTS = [
    'PassWord = "madeup+madeup"',
    "api_key:short",
    "token=token =madeupmadeupmadeup",
    "'ApiKey': '0123456789abcdef0123'",
    "AKIA" + "MADEUP0" * 2,
    "AKIA" + "X" * 13,
    "0123456789abcde",
    "ghp_" + "x" * 36,
    "xoxb-" + "made-up-" * 2,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    "eyJmadeup00.eyJmadeup00.madeup00",
    "Authorization: Bearer " + "x" * 16,
    "ftp://nobody:madeup@host.invalid",
    "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n-----END MADE UP PRIVATE KEY-----",
    "🙂é",
    " ",
    "\n",
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "abc(de|fg)?hij",
        "(?i)x(abc)+y|[pq]rst*",
        r"a[^b]cde\d{2}(fgh|i.)",
        "(abc)*d?efg",
    ],
)
@given(data=st.data())
@settings(max_examples=40, deadline=None)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii")))
    assert matches_query(build_trigram_query(pattern), text)
    assert not matches_query(build_trigram_query(pattern), "nothing of the kind")


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{16,}", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]]cde"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == ANY_TEXT


def test_postings_are_intersected(spark):
    query = build_trigram_query("abcd|xyz")
    docs = documents(
        spark, [(0, "abc"), (1, "ABC bcd"), (2, "xyz"), (64, "bcd"), (-1, "abcd")]
    )
    candidates = intersect_postings(build_postings(docs, query.trigrams()), [query])
    assert_rows_equal(
        candidates, [(0, 0b110), (-1, -(2**63))], "id_range candidates[0]"
    )


def test_indexes_trigram_at_any_byte_offset(spark):
    docs = documents(
        spark, [(n, "é" * (n // 2) + "." * (n % 2) + "aBc") for n in range(320)]
    )
    assert_rows_equal(
        build_postings(docs, ["abc"]), [("abc", id_range, -1) for id_range in range(5)]
    )


def brute_force_secret_spans(text):
    spans = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(spans))


def test_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=n)) for n in [*range(60), 30_000]]
    rows = [
        *enumerate([None, *FRAGMENTS, *random_texts], -20),
        (None, FRAGMENTS[0]),
        (-19, "clean"),
    ]
    result = find_secrets(documents(spark, rows))
    spans = [(row.doc_id, tuple(map(tuple, row.secrets))) for row in result.collect()]
    assert to_multiset(spans) == to_multiset(
        (doc_id, brute_force_secret_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, doc_spans in spans for *_, kind in doc_spans} == {
        rule.kind for rule in RULES
    }
    assert not re.search(
        "Python|Pandas|InArrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_redaction_replaces_only_secrets(spark):
    expected_by_text = {
        "🙂 token=0123456789abcdef-x é 0123456789abcdef": "🙂 <SECRET> é <SECRET>",
        f"{FRAGMENTS[4]} stays": "<SECRET> stays",
        "token=short": "token=short",
        f"é {FRAGMENTS[4]} " * 20_000: "é <SECRET> " * 20_000,
        "": "",
        None: None,
    }
    docs = documents(spark, enumerate(expected_by_text)).withColumnRenamed(
        "spans", "secrets"
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert_rows_equal(redacted, enumerate(expected_by_text.values()), "doc_id text")


def test_handles_empty_input_and_unindexed_rules(spark):
    assert redact_secrets(documents(spark, [])).count() == 0
    redacted = redact_secrets(
        documents(spark, [(1, "pin 1234")]), [Rule("pin", r"\d{4}")], "#"
    )
    assert_rows_equal(redacted, [("pin #",)], "text")
