"""Helpers for running NumPy code in Spark tasks on size-bounded batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import muster
from muster.llm.support.arrays import batch_slices
from muster.llm.support.columns import as_bytes, columns_except
from muster.llm.support.texts import Texts

# Return type of a task function: maps each output column name to an array or list.
Columns = Mapping[str, Any]

BATCH_BYTES = 1 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_text_batches(
    column: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield the row slice and texts for each batch of a column. Texts are never split."""
    texts = Texts.from_arrow(column)
    return (
        (row_slice, texts[row_slice])
        for row_slice in batch_slices(texts.offsets, batch_bytes)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function to the Arrow record batches of each partition."""
    to_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded."""
    to_batch = _make_batch_builder(df.sparkSession, schema)
    return _repartition_and_group(df, keys).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroups two DataFrames by key. Either side may be empty."""
    to_batch = _make_batch_builder(left_df.sparkSession, schema)
    cogrouped = _repartition_and_group(left_df, keys).cogroup(
        _repartition_and_group(right_df, keys)
    )
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(to_batch(func(left, right))), schema
    )


def annotate(
    docs: DataFrame, text_col: str, func: Callable[[Texts], Columns], schema: str
) -> DataFrame:
    """Add the columns ``func`` computes from each text, replacing any with the same names."""
    to_batch = _make_batch_builder(docs.sparkSession, schema)
    annotation_schema = StructType.fromDDL(schema)

    @F.arrow_udf(annotation_schema)
    def annotate_udf(column: pa.Array) -> pa.Array:
        batches = [to_batch(func(texts)) for _, texts in iter_text_batches(column)]
        return pa.concat_batches(batches).to_struct_array()

    return docs.select(
        *columns_except(docs, annotation_schema.names),
        F.inline(F.array(annotate_udf(as_bytes(text_col))))
    )


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for steps that materialize their results.

    Otherwise the files stay on disk until garbage collection finds them unreferenced.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def _repartition_and_group(df: DataFrame, keys: list[str]):
    # Pin the partition count: AQE coalesces by byte size, which underestimates the compute cost.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _add_library_to_worker_path(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Let the workers of a local session import this library even if it is not installed."""
    sc = spark.sparkContext
    root = str(Path(muster.__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
