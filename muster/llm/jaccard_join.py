"""Group near-duplicate documents by the Jaccard similarity of their word n-grams.

Uses prefix filtering with length, positional and suffix filters (PPJoin+; Xiao, Wang, Lin and Yu,
2008). Each set is sorted by ascending corpus frequency. Two similar sets must then share one of
their first few n-grams, so joining on those *prefixes* produces no false negatives.

A large group of duplicates would still generate quadratically many pairs. Two steps prevent that:

- Identical sets are deduplicated before the join.
- Sets that share a prefix n-gram are first compared with one representative, the *hub*. This
  connects most of a group in linear work. Only pairs that remain unconnected are compared next.

Where a join may be skewed by a hot token, hub or label, both sides are read from materialized
results so that adaptive query execution can split the skewed partitions.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.kernels.overlap import overlaps_by, shingle_sets
from muster.llm.support.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
    to_binary,
)
from muster.llm.support.corpus import BLOCK_BYTES, Block, Corpus
from muster.llm.support.tally import Occurrences, DistributedCounter
from muster.llm.support.tasks import Columns, dropping_shuffle_files, map_batches
from muster.scaling.graphs import connected_components
from muster.scaling.joins import skew_join
from muster.storage.scratch import materialize, materialize_result

_SIGNATURE_WORDS = 4
_HASH_BITS = 56

_SETS = """row_id long, doc_id long, text_hash long, size long, digest binary,
    prefix array<long>, signature array<long>, shared binary"""


def find_similarity_groups(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find groups of documents connected by a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles of ``n_words`` words, or the entire text if it is shorter. Null or blank texts have an
    empty set and never match. The threshold uses integer arithmetic, so exact ties match. N-grams
    are compared by hash. Each row is a separate document, even if its id is duplicated. Rows with
    a null id match normally but never supply a group's id. Long texts are not truncated, other
    columns are ignored, and empty input produces empty output.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
        its group), ``is_first`` (true for exactly one row per group, which has that id) and
        ``text_hash``.
    """
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError("threshold must be in (0, 1], and n_words at least 1")
    spark = docs.sparkSession
    share = Fraction(threshold).limit_denominator(10_000)

    def build_sorted_sets() -> DataFrame:
        corpus = Corpus.of(docs, block_bytes, text_hash=F.xxhash64("text"))
        counter = DistributedCounter(corpus.n_blocks)
        counts = counter.answers(
            corpus, lambda block: Occurrences(shingle_sets(block.texts, n_words)[0])
        )
        return corpus.map_with(
            counts, partial(_sort_tokens_by_frequency, n_words, share, counter), _SETS
        )

    def build_groups() -> DataFrame:
        return _assign_groups(
            materialize_result(spark, build_sorted_sets, "sets"), share
        )

    with dropping_shuffle_files(spark):
        return materialize_result(spark, build_groups, "groups")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group from :func:`find_similarity_groups`, preserving all columns.

    The row with the lowest id is kept. Rows with the same id and text are deduplicated.
    """
    representatives = find_similarity_groups(docs, n_words, threshold).where("is_first")
    join_key = F.struct(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")
    )
    rows = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    keys_to_keep = representatives.select(F.struct("doc_id", "text_hash").alias("key"))
    return (
        rows.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def _sort_tokens_by_frequency(
    n_words: int,
    share: Fraction,
    tally: DistributedCounter,
    block: Block,
    answers: pa.Table,
) -> Columns:
    """Encode each document's n-grams as tokens sorted by ascending frequency.

    N-grams unique to one document are omitted. A document whose entire prefix is unique cannot
    match, so it gets no tokens and a null digest.
    """
    hashes, offsets = shingle_sets(block.texts, n_words)
    counts = tally.totals(hashes, answers).counts
    sizes = np.diff(offsets)
    n_shared = segment_sums(counts > 1, offsets)
    min_overlap = -(-sizes * share.numerator // share.denominator)
    can_match = (n_shared >= min_overlap) & (sizes > 0)

    keep_mask = (counts > 1) & np.repeat(can_match, sizes)
    # A token's high bits encode its log-scaled frequency, with four buckets per doubling.
    freq_buckets = (4 * np.log2(counts[keep_mask]) - 4).astype(np.int64)
    tokens = (freq_buckets << _HASH_BITS) | (
        hashes[keep_mask] >> (64 - _HASH_BITS)
    ).astype(np.int64)
    token_offsets = lengths_to_offsets(n_shared * can_match)
    digests = [None] * len(sizes)
    for row in np.flatnonzero(can_match):
        tokens[token_offsets[row] : token_offsets[row + 1]].sort()
        digests[row] = xxhash.xxh3_128_digest(hashes[offsets[row] : offsets[row + 1]])

    prefix_lengths = (n_shared - min_overlap + 1) * can_match
    prefixes = tokens[concat_ranges(token_offsets[:-1], prefix_lengths)]
    return {
        "row_id": block.row_ids(),
        "doc_id": block.fields["doc_id"].combine_chunks(),
        "text_hash": block.fields["text_hash"].combine_chunks(),
        "size": sizes,
        "digest": digests,
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths), prefixes
        ),
        "signature": list(_bitmap_signatures(tokens, token_offsets)),
        "shared": to_binary(tokens, token_offsets),
    }


def _bitmap_signatures(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build XOR bitmaps whose Hamming distance is a lower bound on the count of differing tokens."""
    n_sets = len(offsets) - 1
    n_bits = 64 * _SIGNATURE_WORDS
    bitmaps = np.zeros(n_sets * _SIGNATURE_WORDS, np.int64)
    bit_indices = offsets_to_parent_indices(offsets) * n_bits + tokens % n_bits
    np.bitwise_xor.at(bitmaps, bit_indices >> 6, 1 << (bit_indices & 63))
    return bitmaps.reshape(n_sets, _SIGNATURE_WORDS)


def _assign_groups(sets: DataFrame, share: Fraction) -> DataFrame:
    rows = sets.select("row_id", "doc_id", "text_hash", "size", "digest")
    candidates = rows.where(F.col("digest").isNotNull())
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "row_id")
    distinct_sets = materialize(
        candidates.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_copies"))
        .withColumn("row_id", F.col("first.row_id")),
        "classes",
    )
    components = _find_connected_components(sets, distinct_sets, share)
    members = materialize(distinct_sets.join(components, "row_id"), "members")
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    group_lookup = skew_join(
        members.select("digest", "component"), representatives, ["component"]
    )

    assigned = skew_join(candidates, materialize(group_lookup, "named"), ["digest"])
    singletons = rows.where(F.col("digest").isNull()).withColumn("first", sort_key)
    return singletons.unionByName(assigned.drop("component")).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row_id") == F.col("row_id")).alias("is_first"),
        "text_hash",
    )


def _find_connected_components(
    sets: DataFrame, distinct_sets: DataFrame, share: Fraction
) -> DataFrame:
    """Return ``(row_id, component)`` for the representative row of each distinct set."""
    # Prefer hubs with the fewest unique n-grams, then those whose rarest n-gram is most frequent.
    n_unique = F.col("size") - F.col("n_shared")
    hub_rank = F.struct(n_unique, -F.col("prefix")[0], -F.col("n_copies"), "row_id")
    n_shared = F.size("prefix") + _ceil_fraction(F.col("size"), share) - 1
    nodes = sets.where(F.col("digest").isNotNull()).select(
        "row_id", "size", "prefix", "signature", n_shared.alias("n_shared")
    )
    nodes = nodes.join(distinct_sets.select("row_id", "n_copies"), "row_id").withColumn(
        "merit", hub_rank
    )
    nodes = materialize(nodes, "heads")

    hub_pairs = materialize(_hub_candidate_pairs(nodes, share), "pairs")
    hub_edges = materialize(_verified(hub_pairs, sets, share), "links")
    ranks = nodes.select("row_id", "merit")
    neighbour_ranks = hub_edges.join(
        ranks.toDF("neighbour", "merit"), "neighbour"
    ).select("node", "merit")
    labels = (
        ranks.union(neighbour_ranks)
        .groupBy("row_id")
        .agg(F.min("merit").row_id.alias("label"))
    )
    nodes = materialize(nodes.join(labels, "row_id"), "heads")

    pending_pairs = _cross_component_pairs(nodes, share)
    pending_pairs = pending_pairs.join(
        _to_undirected_edges(hub_pairs), ["node", "neighbour"], "left_anti"
    )
    edges = hub_edges.union(_verified(materialize(pending_pairs, "pairs"), sets, share))
    labels = nodes.select("row_id", "label")
    for side in ("node", "neighbour"):
        edges = (
            edges.join(labels.toDF(side, "label"), side)
            .drop(side)
            .withColumnRenamed("label", side)
        )
    components = materialize(
        connected_components(materialize(edges, "links")), "components"
    )
    return labels.join(components.toDF("label", "component"), "label", "left").select(
        "row_id", F.coalesce("component", "label").alias("component")
    )


def _build_prefix_postings(nodes: DataFrame, name: str, *fields: str) -> DataFrame:
    """Return one row per set and prefix token. ``n_left`` counts that token and all later ones."""
    postings = nodes.select("*", F.posexplode("prefix").alias("place", "token"))
    n_remaining = (F.col("n_shared") - F.col("place")).alias("n_left")
    return postings.select(
        "token", F.struct(*fields, "row_id", "size", n_remaining).alias(name)
    )


def _hub_candidate_pairs(nodes: DataFrame, share: Fraction) -> DataFrame:
    hubs = (
        _build_prefix_postings(nodes, "b", "merit")
        .groupBy("token")
        .agg(F.min("b").alias("b"))
    )
    hubs = materialize(hubs.withColumn("b", F.col("b").dropFields("merit")), "hubs")
    pairs = _build_prefix_postings(nodes, "a").join(hubs, "token")
    return _to_edges(
        pairs.where("a.row_id != b.row_id").where(_passes_candidate_filters(share))
    ).distinct()


def _cross_component_pairs(nodes: DataFrame, share: Fraction) -> DataFrame:
    """Return candidate pairs with different labels.

    At least one set in each pair has a label other than the shared token's most frequent label.
    """
    label_stats = _build_prefix_postings(nodes, "a", "label").groupBy(
        "token", "a.label"
    )
    label_stats = label_stats.agg(
        F.count("*").alias("n_sets"), F.min("a.size").alias("least_size")
    )
    token_stats = label_stats.groupBy("token").agg(
        F.max(F.struct("n_sets", "label")).label.alias("main_label"),
        F.min("least_size").alias("least_size"),
        F.count("*").alias("n_labels"),
    )
    token_stats = materialize(token_stats.where("n_labels > 1"), "tokens")

    def passes_positional_filter(size_col: str) -> Column:
        return F.col("a.n_left") >= _min_overlap(
            F.col("a.size") + F.col(size_col), share
        )

    postings = _build_prefix_postings(nodes, "a", "label", "signature").join(
        token_stats, "token"
    )
    postings = materialize(
        postings.where(passes_positional_filter("least_size")), "postings"
    )
    right_postings = postings.select("token", "a.size", F.col("a").alias("b"))
    # Including size in the join key avoids pairing these postings with sets too large to match.
    minority_postings = (
        postings.where(F.col("a.label") != F.col("main_label"))
        .join(
            materialize(right_postings.select("token", "size").distinct(), "sizes"),
            "token",
        )
        .where(passes_positional_filter("size"))
    )
    pairs = minority_postings.join(right_postings, ["token", "size"])
    total_size = F.col("a.size") + F.col("b.size")
    differing_bits = (
        F.bit_count(F.col("a.signature")[i].bitwiseXOR(F.col("b.signature")[i]))
        for i in range(_SIGNATURE_WORDS)
    )
    passes_bitmap_filter = reduce(add, differing_bits) <= total_size - 2 * _min_overlap(
        total_size, share
    )
    labels_differ = F.col("a.label") != F.col("b.label")
    return _to_undirected_edges(
        _to_edges(
            pairs.where(
                labels_differ & _passes_candidate_filters(share) & passes_bitmap_filter
            )
        )
    ).distinct()


def _passes_candidate_filters(share: Fraction) -> Column:
    """Build the length and positional filters. A true match passes at its first shared token."""
    sizes = F.col("a.size"), F.col("b.size")
    passes_length = F.least(*sizes) >= _ceil_fraction(F.greatest(*sizes), share)
    passes_position = F.least("a.n_left", "b.n_left") >= _min_overlap(
        add(*sizes), share
    )
    return passes_length & passes_position


def _min_overlap(total_size: Column, share: Fraction) -> Column:
    """Return the minimum overlap for two sets of this combined size to meet the threshold."""
    return _ceil_fraction(total_size, share / (1 + share))


def _ceil_fraction(value: Column, share: Fraction) -> Column:
    scaled = value * share.numerator + share.denominator - 1
    return F.call_function("div", scaled, F.lit(share.denominator))


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("a.row_id").alias("node"), F.col("b.row_id").alias("neighbour")
    )


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    endpoints = "node", "neighbour"
    return pairs.select(F.least(*endpoints), F.greatest(*endpoints)).toDF(*endpoints)


def _verified(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Filter distinct ``(node, neighbour)`` candidates to true matches, verifying each once."""
    overlap_ratio = share / (1 + share)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            total_sizes = (
                batch["node_size"].to_numpy() + batch["neighbour_size"].to_numpy()
            )
            min_overlaps = -(
                -total_sizes * overlap_ratio.numerator // overlap_ratio.denominator
            )
            left, right = (
                _to_numpy_arrays(batch[f"{side}_tokens"])
                for side in ("node", "neighbour")
            )
            is_match = pa.array(
                map(overlaps_by, left, right, min_overlaps.tolist()), pa.bool_()
            )
            yield {side: batch[side].filter(is_match) for side in ("node", "neighbour")}

    tokens = sets.where(F.col("digest").isNotNull()).select("row_id", "size", "shared")
    for side in ("node", "neighbour"):
        pairs = pairs.join(tokens.toDF(side, f"{side}_size", f"{side}_tokens"), side)
    return map_batches(pairs, verify, "node long, neighbour long")


def _to_numpy_arrays(column: pa.Array) -> list[np.ndarray]:
    tokens, offsets = from_binary(column, np.int64)
    return np.split(np.require(tokens, requirements=["ALIGNED"]), offsets[1:-1])
