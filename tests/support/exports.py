"""Helpers for writing small test exports from Python rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muster.plans.site import EXPORT_TIME
from muster.sources.schemas import SCHEMAS, get_declared_schema

Rows = Sequence[dict]


def before_export(**offset: float) -> datetime:
    """Return the export time minus an offset given as ``timedelta`` keyword arguments."""
    return EXPORT_TIME - timedelta(**offset)


def after_export(**offset: float) -> datetime:
    """Return the export time plus an offset given as ``timedelta`` keyword arguments."""
    return EXPORT_TIME + timedelta(**offset)


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write rows of a source table to a single Parquet file. Omitted columns are null."""
    schema = to_arrow_schema(get_declared_schema(table))
    assert {name for row in rows for name in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_export(export_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write an export with one directory per table. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_rows(
            export_dir / f"{table}.parquet" / "first.parquet",
            table,
            tables.get(table, []),
        )
    return str(export_dir)


def create_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def members(collection_id: str, *device_ids: int, **overrides) -> list[dict]:
    """Build one membership row per device, defaulting to a named client member."""
    defaults = {
        "collection_id": collection_id,
        "member_name": "member",
        "is_client_member": True,
    }
    return [
        {**defaults, "device_id": device_id, **overrides} for device_id in device_ids
    ]
