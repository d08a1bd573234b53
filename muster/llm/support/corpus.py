"""A corpus stored as compressed blocks of documents, for multi-pass operators.

Blocks are evenly sized regardless of skew in ids or texts, and are materialized once to shared
scratch storage. A block id and offset therefore identify the same byte across passes and retries.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.support.columns import as_bytes
from muster.llm.support.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    iter_text_batches,
)
from muster.llm.support.texts import Texts
from muster.storage.scratch import materialize

BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = "block long, documents binary"

# By default, Parquet would buffer 100 corpus blocks before its first row group size check.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Block:
    """A batch of documents, with their text in ``texts`` and other columns in ``fields``."""

    number: int
    texts: Texts
    fields: pa.Table

    @classmethod
    def each_of(cls, batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator["Block"]:
        """Deserialize stored blocks one at a time."""
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["documents"]):
                table = pa.ipc.open_stream(
                    zstandard.decompress(payload.as_buffer())
                ).read_all()
                yield cls(
                    block_id.as_py(),
                    Texts.from_arrow(table["text"]),
                    table.drop("text"),
                )

    def packed(self) -> Columns:
        """Serialize and compress the block into one ``BLOCK_SCHEMA`` row."""
        table = self.fields.append_column("text", self.texts.to_arrow())
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return {
            "block": [self.number],
            "documents": [zstandard.compress(sink.getvalue(), 1)],
        }

    def lot(self) -> int:
        """Return a deterministic 32-bit hash of the block id."""
        return xxhash.xxh32_intdigest(str(self.number).encode())

    def row_ids(self) -> np.ndarray:
        """Return an id for each document that is unique in the corpus, even for duplicate rows."""
        return self.number + np.arange(len(self.texts))


@dataclass(frozen=True)
class Corpus:
    """A materialized corpus with one block per row."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, **fields: Column
    ) -> "Corpus":
        """Build a corpus from ``doc_id``, ``text`` and extra fields. Texts never span blocks."""

        def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            block_id = TaskContext.get().partitionId() << 33
            for batch in batches:
                for row_slice, texts in iter_text_batches(batch["text"], block_bytes):
                    yield Block(
                        block_id, texts, pa.table(batch[row_slice]).drop("text")
                    ).packed()
                    block_id += len(texts)

        columns = {
            "doc_id": F.col("doc_id").cast("long"),
            "text": as_bytes("text"),
            **fields,
        }
        df = docs.select(*(column.alias(name) for name, column in columns.items()))
        return cls.store(map_batches(df, serialize_blocks, BLOCK_SCHEMA))

    @classmethod
    def store(cls, blocks: DataFrame) -> "Corpus":
        """Materialize a DataFrame of serialized blocks as a corpus."""
        materialized = materialize(blocks, "blocks", _BLOCK_FILE_OPTIONS)
        return cls(materialized, materialized.count())

    def map(self, func: Callable[[Block], Columns], schema: str) -> DataFrame:
        """Apply a function to each block, without a shuffle."""
        return map_batches(
            self.blocks, lambda batches: map(func, Block.each_of(batches)), schema
        )

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply a function to each block and its messages, cogrouped on the ``block`` column."""

        def process_cogroup(block_rows: pa.Table, block_messages: pa.Table) -> Columns:
            (block,) = Block.each_of([block_rows])
            return func(block, block_messages)

        return map_cogroups(self.blocks, messages, ["block"], process_cogroup, schema)
