"""Benchmark decontamination: detect documents that contain benchmark questions or answers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.kernels.automaton import WindowMatcher
from muster.llm.support.columns import as_bytes, columns_except
from muster.llm.support.tasks import annotate
from muster.storage.scratch import materialize

# An automaton uses roughly 300 times as much memory as its source text.
AUTOMATON_TEXT_BYTES = 640 << 10

_FINDINGS_SCHEMA = """n_words long,
    hits array<struct<first_word: long, last_word: long, start: long, end: long>>,
    items array<string>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so matching
    ignores whitespace and punctuation. A window is ``window`` consecutive words from one field of
    an item, or the entire field if it is shorter. Null texts have no words, and long texts are not
    truncated. Items with a null id can match but are omitted from ``items``; duplicate items count
    once. Every row of ``docs`` is returned, and an empty benchmark produces no matches.

    Args:
        docs: DataFrame with a ``text`` column.
        benchmark: DataFrame with ``item_id`` and the columns in ``fields``.
        fields: Benchmark text columns, such as the question and the answer.
        window: Number of words per window.
        min_percent: Minimum percentage of matched words (inclusive) to flag a document.
        automaton_text_bytes: Benchmark text budget per automaton. A benchmark within it is
            broadcast as one automaton, and the documents are scanned once without a shuffle. A
            larger one takes one pass per shard, and hits from different shards may overlap.

    Returns:
        ``docs`` with these columns added or replaced: ``n_words``, ``hits`` (word indices and
        end-exclusive character offsets in the original text), ``items`` (matched item ids as
        sorted strings), ``n_hit`` and ``contaminated``.
    """
    text_col = F.explode(F.array(*map(as_bytes, fields))).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), text_col).distinct()
    n_shards = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // automaton_text_bytes + 1
    if n_shards == 1:
        annotated = _scan(docs, items, window)
    else:
        annotated = _scan_in_shards(docs, items, window, n_shards)

    hit_indices = F.flatten(
        F.transform("hits", lambda hit: F.sequence(hit.first_word, hit.last_word))
    )
    n_hit = F.col("n_hit")
    return annotated.withColumn(
        "n_hit", F.size(F.array_distinct(hit_indices)).cast("long")
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(rows, benchmark, **options)
        .where("NOT contaminated")
        .select("row.*")
    )


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    item_data = items.toArrow().to_pydict()
    matcher = WindowMatcher(item_data["item_id"], item_data["text"], window)
    matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)
    return annotate(
        docs, "text", lambda texts: matcher_bc.value.scan(texts), _FINDINGS_SCHEMA
    )


def _scan_in_shards(
    docs: DataFrame, items: DataFrame, window: int, n_shards: int
) -> DataFrame:
    row_struct = F.struct(*columns_except(docs, ["n_words", "hits", "items"])).alias(
        "row"
    )
    rows = materialize(
        docs.select(row_struct, F.monotonically_increasing_id().alias("number")),
        "documents",
    )
    shard_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))

    def scan_shard(shard: int) -> DataFrame:
        annotated = _scan(
            rows.select("number", "row.text"), items.where(shard_col == shard), window
        )
        return materialize(
            annotated.drop("text").where((F.size("hits") > 0) | (shard == 0)), "hits"
        )

    merged = (
        reduce(DataFrame.union, map(scan_shard, range(n_shards)))
        .groupBy("number")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
                "items"
            ),
        )
    )
    return rows.join(merged, "number").select("row.*", "n_words", "hits", "items")
