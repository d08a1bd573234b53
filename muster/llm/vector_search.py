"""Exact top-k search by integer inner product, with block-at-a-time pruning.

The index is partitioned into *segments* and the queries into *batches*, both of bounded size. Each
task searches one segment for one batch, so neither side is broadcast or fully loaded into memory.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.llm.kernels.block_max import BlockIndex, order_by_similarity
from muster.llm.support.arrays import lengths_to_offsets
from muster.llm.support.tasks import Columns, map_cogroups, map_groups
from muster.storage.scratch import materialize

# Two vectors with squared norms below this have an inner product that fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18

_BLOCKS_SCHEMA = """segment long, ids array<long>, maxima array<long>, minima array<long>,
    weights array<array<long>>"""
_HITS_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``x`` in ``embedding`` to ``floor(scale * x)``.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    norm is so large that scores could overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    # A null component makes the norm null; Spark sorts NaN above every number.
    is_valid = F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    vector = F.transform(scaled, lambda x: F.floor(x))
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(
    vectors: DataFrame,
    block_size: int = 8,
    segment_size: int = 16_384,
    are_stored: bool = False,
) -> DataFrame:
    """Index quantized vectors as a materialized table with one row per block.

    Rows are assigned to segments at random, so duplicates of one vector do not skew a segment.
    Unless ``are_stored`` is set, they are materialized first so that task retries produce the same
    assignment.
    """
    segmented, _ = _assign_random_groups(
        vectors.select("vec_id", "vector"), "segment", segment_size, are_stored
    )
    blocks = map_groups(
        segmented, ["segment"], partial(_index_segment, block_size), _BLOCKS_SCHEMA
    )
    return materialize(blocks, "vector-index")


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, batch_size: int = 4096
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product per query, excluding its own id.

    Ties are broken by ascending ``vec_id``. Vectors of different dimensions are zero-padded.
    Neither queries nor candidates are deduplicated. If either input is empty, the result is
    empty.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    batches, n_batches = _assign_random_groups(
        queries.select("vec_id", "vector"), "batch", batch_size
    )
    n_segments = (index.agg(F.max("segment")).first()[0] or 0) + 1
    hits = map_cogroups(
        index.withColumn("batch", _explode_group_ids(n_batches)),
        batches.withColumn("segment", _explode_group_ids(n_segments)),
        ["segment", "batch"],
        partial(_search_segment, k),
        _HITS_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _assign_random_groups(
    rows: DataFrame, group_col: str, group_size: int, are_stored: bool = False
) -> tuple[DataFrame, int]:
    """Add row ids and random groups of about ``group_size``; return the rows and group count."""
    with_row_ids = rows.withColumn("row", F.monotonically_increasing_id())
    if not are_stored:
        with_row_ids = materialize(with_row_ids, "vectors")
    n_groups = with_row_ids.count() // group_size + 1
    return (
        with_row_ids.withColumn(group_col, F.pmod(F.xxhash64("row"), F.lit(n_groups))),
        n_groups,
    )


def _explode_group_ids(n_groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1)))


def _index_segment(block_size: int, rows: pa.Table) -> Columns:
    vectors = _to_matrix(rows["vector"])
    order = order_by_similarity(vectors, block_size)
    offsets = np.append(np.arange(0, len(order), block_size), len(order))
    sorted_rows = rows.take(order)
    return {
        "segment": rows["segment"].to_numpy()[offsets[:-1]],
        "ids": pa.ListArray.from_arrays(
            offsets, sorted_rows["vec_id"].combine_chunks()
        ),
        "maxima": list(np.maximum.reduceat(vectors[order], offsets[:-1])),
        "minima": list(np.minimum.reduceat(vectors[order], offsets[:-1])),
        "weights": pa.ListArray.from_arrays(
            offsets, sorted_rows["vector"].combine_chunks()
        ),
    }


def _search_segment(k: int, blocks: pa.Table, queries: pa.Table) -> Columns:
    if not len(blocks) or not len(queries):
        return dict.fromkeys(["query_row", "query_id", "vec_id", "score"], [])
    weights = _to_matrix(pc.list_flatten(blocks["weights"]))
    index = BlockIndex(
        pc.list_flatten(blocks["ids"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(blocks["ids"]).to_numpy()),
        weights,
        np.hstack([_to_matrix(blocks["maxima"]), _to_matrix(blocks["minima"])]),
    )
    query_ids = queries["vec_id"].to_numpy()
    n_dims = weights.shape[1]
    vectors = _to_matrix(queries["vector"], n_dims)[:, :n_dims]
    ids, scores = index.top(vectors, query_ids, k)
    n_hits = index.n_hits(query_ids, k)
    return {
        "query_row": np.repeat(queries["row"].to_numpy(), n_hits),
        "query_id": np.repeat(query_ids, n_hits),
        "vec_id": ids,
        "score": scores,
    }


def _to_matrix(vectors: pa.ChunkedArray, min_dims: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
