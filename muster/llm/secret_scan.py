"""Detect and redact credentials using only Spark SQL functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those. Adding a rule is therefore cheap unless its pattern has no required trigrams.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm import trigram_index
from muster.llm.support.columns import let, columns_except
from muster.scaling.joins import lookup_join
from muster.storage.scratch import materialize


class Rule(NamedTuple):
    """A secret detection rule: a regex whose ``group`` must capture ``min_length``+ characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: ?bearer [\w.~+/=-]{16,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{4,}@"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,16}PRIVATE KEY-----)?",
    ),
)

RULES = (*GENERIC_RULES, *FORMAT_RULES)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each match.

    Offsets are in characters. Each rule finds its leftmost non-overlapping matches, then drops
    those below its minimum length. Matches from different rules may overlap; they are sorted by
    start offset, then by rule order.

    Null text has no secrets, and long text is scanned in full. Every row is returned with the
    matches in its own text, even if its ``doc_id`` is duplicated or null. Other columns are
    preserved, but an existing ``secrets`` column is replaced. Empty input gives empty output.
    """
    queries = {rule: trigram_index.build_trigram_query(rule.pattern) for rule in rules}
    indexed = {
        rule: query
        for rule, query in queries.items()
        if query != trigram_index.ANY_TEXT
    }
    df = docs.select(
        F.struct(*columns_except(docs, ["secrets"])).alias("row"),
        trigram_index.id_range(F.col("doc_id")).alias("id_range"),
    )
    if indexed:
        trigrams = set().union(*(query.trigrams() for query in indexed.values()))
        postings = trigram_index.build_postings(docs, trigrams)
        candidates = trigram_index.intersect_postings(postings, list(indexed.values()))
        df = lookup_join(
            df, materialize(candidates, "candidates"), ["id_range"], "left"
        )

    text = F.col("row.text")
    doc_id = F.col("row.doc_id")

    def extract_matches(rule: Rule) -> Column:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        if rule not in indexed:
            return matches
        bitmap = F.col("candidates")[list(indexed).index(rule)]
        is_candidate = bitmap.bitwiseAND(trigram_index.id_bit(doc_id)) != 0
        return F.when(doc_id.isNull() | is_candidate, matches)

    spans = (
        _match_spans(text, extract_matches(rule), rule, i)
        for i, rule in enumerate(rules)
    )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans))))
    secrets = F.transform(sorted_spans, lambda span: span.dropFields("rule"))
    return df.select("row.*", F.explode(F.array(secrets)).alias("secrets"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret that :func:`find_secrets` detects in ``text`` with ``placeholder``.

    Overlapping secrets share one placeholder. All rows and columns are preserved, and text that
    is null or contains no secrets is unchanged.
    """
    scanned = find_secrets(
        docs.select("doc_id", "text", F.struct("*").alias("original")), rules
    )
    secrets = F.col("secrets")

    def redact(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(secret: Column, index: Column) -> Column:
            gap = substring(max_ends[index], secret.start)
            return F.when(
                secret.start >= max_ends[index], F.concat(gap, F.lit(placeholder))
            )

        suffix = substring(F.element_at(max_ends, -1), F.size(chars))
        return F.concat_ws("", F.transform(secrets, redact_segment), suffix)

    running_max_ends = _prefix_scan(F.array_prepend(secrets.end, 0), F.greatest)
    redacted = let(
        F.split("text", ""),
        lambda chars: let(running_max_ends, lambda ends: redact(chars, ends)),
    )
    text = F.when(F.size(secrets) > 0, redacted).otherwise(F.col("text"))
    return scanned.select(
        F.col("original").withField("text", text).alias("row")
    ).select("row.*")


def _match_spans(text: Column, matches: Column, rule: Rule, rule_index: int) -> Column:
    """Return the spans of a rule's matches, or null if the pattern does not match.

    Offsets are derived from the cumulative lengths of the matches and the gaps before them.
    """
    pattern = F.lit(rule.pattern)

    def build_spans(matched: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matched))
        deltas = F.zip_with(
            gaps, matched, lambda gap, match: F.length(gap) + F.length(match)
        )
        match_structs = F.arrays_zip(
            matched.alias("match"),
            _prefix_scan(deltas, lambda a, b: a + b).alias("end"),
            F.regexp_extract_all(text, pattern, rule.group).alias("value"),
        ).cast("array<struct<match: string, end: int, value: string>>")
        return F.transform(
            F.filter(match_structs, lambda m: F.length(m.value) >= rule.min_length),
            lambda m: F.struct(
                (m.end - F.length(m.match)).alias("start"),
                F.lit(rule_index).alias("rule"),
                m.end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )

    return let(
        matches, lambda matched: F.when(F.size(matched) > 0, build_spans(matched))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(n log n) by stride doubling."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_previous(value: Column, index: Column) -> Column:
            return combine(value, F.coalesce(F.get(acc, index - stride), F.lit(0)))

        return F.when(
            stride < F.size(acc), F.transform(acc, combine_previous)
        ).otherwise(acc)

    strides = F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))")
    return F.aggregate(strides, values, scan_step)
