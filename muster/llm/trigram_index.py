"""An inverted trigram index that narrows down which documents a regular expression can match.

The approach follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A posting
list is stored as bitmaps of 64 consecutive ids, so a Boolean query is a bitwise expression. The
index is built and queried using only Spark SQL functions.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.support.columns import let

# A subpattern that matches more strings than this is treated as matching anything.
_MAX_ALTERNATIVES = 32
_MAX_CLASS_SIZE = 8
_ID_BITS = 6
_CHUNK_BYTES = 128
# Java parses these as character class unions and intersections; Python does not.
_CLASS_OPERATION = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of lowercase trigrams and subqueries. An empty AND is always true."""

    needs_all: bool
    parts: frozenset["str | TrigramQuery"] = frozenset()

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of ids that satisfy the query, given a map from trigram to bitmap."""
        bitmaps = (
            (
                F.coalesce(postings[part], F.lit(0))
                if isinstance(part, str)
                else part.bitmap(postings)
            )
            for part in sorted(self.parts, key=str)
        )
        if self.needs_all:
            return reduce(lambda a, b: a.bitwiseAND(b), bitmaps, F.lit(-1).cast("long"))
        return reduce(lambda a, b: a.bitwiseOR(b), bitmaps)


ANY_TEXT = TrigramQuery(needs_all=True)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies; ``ANY_TEXT`` if no trigram is required."""
    if _CLASS_OPERATION.search(pattern):
        return ANY_TEXT
    try:
        return _as_query(_analyse_sequence(_parser.parse(pattern)))
    except re.error:
        # Spark supports regex syntax that Python lacks; falling back to a full scan is always safe.
        return ANY_TEXT


def build_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build case-insensitive ``(trigram, id_range, bitmap)`` postings for lowercase ASCII trigrams.

    Each position costs one set lookup, regardless of the number of trigrams. Texts are split into
    overlapping chunks first to avoid copying a long text into the exploded row for every position.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(data) + 1, F.lit(_CHUNK_BYTES))
        return F.transform(
            starts, lambda start: F.substring(data, start, _CHUNK_BYTES + 2)
        )

    chunk = F.explode_outer(let(F.lower("text").cast("binary"), split_into_chunks))
    return (
        docs.select("doc_id", chunk.alias("strip"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(_CHUNK_BYTES))))
        .withColumn("trigram", F.substring("strip", F.col("place"), 3).cast("string"))
        .where(F.col("trigram").isin(sorted(trigrams)))
        .groupBy("trigram", id_range(F.col("doc_id")).alias("id_range"))
        .agg(F.bit_or(id_bit(F.col("doc_id"))).alias("bitmap"))
    )


def intersect_postings(postings: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return ``(id_range, candidates)``, one bitmap per query, for ranges with any candidate."""
    entries = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    by_range = postings.groupBy("id_range").agg(entries.alias("postings"))
    bitmaps = F.array(*(query.bitmap(F.col("postings")) for query in queries))
    candidates = by_range.select("id_range", bitmaps.alias("candidates"))
    return candidates.where(F.exists("candidates", lambda bitmap: bitmap != 0))


def id_range(doc_id: Column) -> Column:
    """Return the id range (bucket) that holds a document's postings."""
    return F.shiftright(doc_id.cast("long"), _ID_BITS)


def id_bit(doc_id: Column) -> Column:
    """Return the document's bitmask within its id range."""
    bit_index = F.pmod(doc_id.cast("long"), F.lit(1 << _ID_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


# Result of analysing a subpattern: the exact set of strings it matches, or else a trigram query.
_RegexInfo = set[str] | TrigramQuery


def _analyse_sequence(items: Iterable[tuple]) -> _RegexInfo:
    required, exact_set = [], {""}
    for item in items:
        info = _analyse_node(*item)
        if isinstance(info, set) and len(exact_set) * len(info) <= _MAX_ALTERNATIVES:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in info}
        elif isinstance(info, set):
            required, exact_set = [*required, exact_set], info
        else:
            required, exact_set = [*required, exact_set, info], {""}
    return _all_of(map(_as_query, [*required, exact_set])) if required else exact_set


def _analyse_node(opcode: object, argument: object) -> _RegexInfo:
    match opcode, argument:
        case syntax.LITERAL, code:
            return _characters([code])
        case syntax.IN, members if dict(members).keys() <= {
            syntax.LITERAL,
            syntax.RANGE,
        }:
            bounds = [
                value if kind is syntax.RANGE else (value, value)
                for kind, value in members
            ]
            return _characters(
                [code for low, high in bounds for code in range(low, high + 1)]
            )
        case (syntax.SUBPATTERN, (_, _, _, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _analyse_sequence(inner)
        case syntax.BRANCH, (_, branches):
            alternatives = list(map(_analyse_sequence, branches))
            if all(isinstance(alternative, set) for alternative in alternatives):
                return set().union(*alternatives)
            return _any_of(map(_as_query, alternatives))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            inner,
        ):
            info = _analyse_sequence(inner)
            if (min_count, max_count) == (0, 1) and isinstance(info, set):
                return info | {""}
            return _as_query(info) if min_count else ANY_TEXT
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return ANY_TEXT


def _characters(codes: list[int]) -> _RegexInfo:
    if len(codes) > _MAX_CLASS_SIZE or not all(
        ord(" ") <= code <= ord("~") for code in codes
    ):
        return ANY_TEXT
    return {chr(code).lower() for code in codes}


def _as_query(known: _RegexInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(parts: Iterable["str | TrigramQuery"]) -> TrigramQuery:
    return _combine_queries(True, frozenset(parts) - {ANY_TEXT})


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(parts)
    return (
        ANY_TEXT if ANY_TEXT in alternatives else _combine_queries(False, alternatives)
    )


def _combine_queries(needs_all: bool, parts: frozenset) -> TrigramQuery:
    match list(parts):
        case [TrigramQuery() as subquery]:
            return subquery
    return TrigramQuery(needs_all, parts)
