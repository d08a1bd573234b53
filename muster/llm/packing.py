"""Packing of tokenized documents into training sequences, splitting only oversized documents.

Chunks are hash-partitioned into shards of bounded size (the ``district`` column), each an independent
bin-packing problem. Each shard is solved by an island-model grouping genetic algorithm, with islands
in separate tasks. After every epoch, each island's best packing migrates to the next in the ring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.kernels.grouping_ga import Island
from muster.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary,
)
from muster.llm.support.columns import as_bytes, columns_except
from muster.llm.support.subwords import subword_encoder
from muster.llm.support.tasks import Columns, map_batches, map_groups, iter_text_batches
from muster.storage.scratch import materialize

SEQUENCE_LENGTH = 2048

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Migrant rows hold a single packing, with null items and sizes.
_ISLANDS_SCHEMA = (
    "district long, island int, items binary, sizes binary, packings array<binary>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. The packing is valid regardless of these values.

    Args:
        district_size: Approximate number of chunks per shard. The last sequence of each shard is
            half empty on average.
        n_islands: Number of populations per shard.
        population: Number of candidate packings per island.
        n_epochs: Number of rounds of independent evolution, each followed by a migration.
        n_children: Number of offspring per island per epoch.
        seed: Random seed. The same seed and materialized chunks produce the same packing.
    """

    district_size: int = 8192
    n_islands: int = 3
    population: int = 4
    n_epochs: int = 3
    n_children: int = 20
    seed: int = 0


def chunk_documents(
    docs: DataFrame, tokenizer: str, max_length: int = SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of up to ``max_length``.

    Null or empty text yields only the EOS token. Every row is treated as a document, even if its id
    is null or duplicated. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length`` and ``ids`` (unsigned 32-bit, little-endian).
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], 2 << 20):
                ids, offsets = subword_encoder(tokenizer).encode(texts)
                ids = np.insert(ids.astype("<u4"), offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                n_chunks = -(-np.diff(offsets) // max_length)
                doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_chunks))
                chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
                chunk_offsets = np.append(
                    offsets[doc_indices] + chunk_indices * max_length, len(ids)
                )
                yield {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": chunk_indices,
                    "start": chunk_indices * max_length,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary(ids, chunk_offsets),
                }

    columns = F.col("doc_id").cast("long"), as_bytes("text").alias("text")
    return map_batches(docs.select(*columns), chunk_partition, _CHUNKS_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, heuristically minimising sequence count.

    Chunks in a sequence are contiguous, with a total ``length`` of at most ``capacity``. Duplicate
    chunks are placed separately. Chunks whose length is null, non-positive or above the capacity get
    nulls. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved.
    Empty input produces empty output.
    """
    row = F.struct(*columns_except(chunks, ["sequence_id", "offset"]))
    chunks_with_id = chunks.select(
        row.alias("row"), F.monotonically_increasing_id().alias("item")
    )
    materialized = materialize(chunks_with_id, "pieces").withColumn(
        "size", F.col("row.length").cast("long")
    )
    items = materialized.where(F.col("size").between(1, capacity - 1)).select(
        "item", "size"
    )

    n_shards = items.count() // evolution.district_size + 1
    islands = items.select(
        "*",
        F.pmod(F.xxhash64("item"), F.lit(n_shards)).alias("district"),
        F.explode(F.sequence(F.lit(0), F.lit(evolution.n_islands - 1))).alias("island"),
    )
    for epoch in range(evolution.n_epochs):
        run_epoch = partial(_run_epoch, capacity, evolution, epoch)
        islands = map_groups(
            islands, ["district", "island"], run_epoch, _ISLANDS_SCHEMA
        )
    assignments = map_groups(
        islands,
        ["district"],
        _assign_sequence_offsets,
        "item long, sequence_id long, offset long",
    )

    is_full = F.col("size") == capacity
    return materialized.join(assignments, "item", "left").select(
        "row.*",
        F.when(is_full, F.col("item"))
        .otherwise(F.col("sequence_id"))
        .alias("sequence_id"),
        F.when(is_full, 0).otherwise(F.col("offset")).alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``ids`` and chunk ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = (
        packed_chunks.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _run_epoch(
    capacity: int, evolution: EvolutionConfig, epoch: int, rows: pa.Table
) -> Columns:
    """Evolve one island, from its items in epoch 0 and its population plus a migrant thereafter."""
    shard_id = rows["district"][0].as_py()
    island_id = rows["island"][0].as_py()
    if epoch == 0:
        rows = rows.sort_by("item")
        items = rows["item"].to_numpy()
        sizes = rows["size"].to_numpy()
        population = []
    else:
        items, sizes, population = _deserialize_islands(rows)
    island = Island(sizes, capacity, [evolution.seed, shard_id, island_id, epoch])
    population = population or island.founders(evolution.population)
    fittest = island.evolve(population, evolution.n_children)[: evolution.population]
    packings = [packing.tobytes() for packing in fittest]
    return {
        "district": [shard_id, shard_id],
        "island": [island_id, (island_id + 1) % evolution.n_islands],
        "items": [items.tobytes(), None],
        "sizes": [sizes.tobytes(), None],
        "packings": [packings, packings[:1]],
    }


def _assign_sequence_offsets(islands: pa.Table) -> Columns:
    """Assign sequences and offsets from a shard's best packing. A sequence takes its first item's id."""
    items, sizes, packings = _deserialize_islands(islands)
    best_packing = min(packings, key=np.max)
    order = np.argsort(best_packing, kind="stable")
    n_items = np.bincount(best_packing)
    first_indices = np.repeat(lengths_to_offsets(n_items)[:-1], n_items)
    items = items[order]
    starts = lengths_to_offsets(sizes[order])[:-1]
    return {
        "item": items,
        "sequence_id": items[first_indices],
        "offset": starts - starts[first_indices],
    }


def _deserialize_islands(
    islands: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Deserialize items, sizes and packings in a deterministic order, regardless of row order."""
    items, sizes = (islands[name].drop_null()[0].as_py() for name in ("items", "sizes"))
    packings = sorted(
        packing
        for row_packings in islands["packings"].to_pylist()
        for packing in row_packings
    )
    return (
        np.frombuffer(items, np.int64),
        np.frombuffer(sizes, np.int64),
        [np.frombuffer(packing, np.int32) for packing in packings],
    )
