"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ka", "lo", "mi", "Ne", "su", "té", "ßa", "語", "🙂", "x1"]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "block",
    "row_id",
    "size",
    "score",
    "labels",
    "spans",
    "start",
    "key",
    "a.b",
]


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random mixed-case words using characters of every UTF-8 byte length."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, n_words))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_df(spark, rows, "doc_id long, text string").select(
        "*", *extra_columns
    )
