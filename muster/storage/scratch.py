"""Scratch storage that is shared by all executors and survives executor loss."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from muster.storage.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Thread-local property, inherited by child threads started through Spark.
_WORKSPACE_PROPERTY = "muster.workspace"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under the one that ``spark.checkpoint.dir`` names.

    Only a session in a single process may leave that setting out. It then works in the folder that
    Spark keeps for the application and removes when it ends.
    """
    sc = spark.sparkContext
    shared_root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_root = f"file://{SparkFiles.getRootDirectory()}"
    return f"{shared_root.rstrip('/')}/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path, inside the current :func:`workspace` if there is one."""
    return f"{_get_current_workspace(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope scratch files to the ``with`` block and delete them on exit.

    DataFrames built inside the block must not be used after it exits.
    """
    sc = spark.sparkContext
    parent_workspace = sc.getLocalProperty(_WORKSPACE_PROPERTY)
    with SharedPath(spark, _get_current_workspace(spark)).temporary_subfolder(
        "workspace"
    ) as folder:
        sc.setLocalProperty(_WORKSPACE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_WORKSPACE_PROPERTY, parent_workspace)


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics. Outside a :func:`workspace` the files are retained, since downstream DataFrames
    may be evaluated at any time. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    return _write_and_read_back(spark, rows, new_scratch_path(spark, purpose), options)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate scratch files."""
    folder = new_scratch_path(spark, purpose)
    with workspace(spark):
        return _write_and_read_back(spark, compute(), folder)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read back in the given session and delete the files on exit."""
    with SharedPath(spark, get_scratch_root(spark)).temporary_subfolder(
        purpose
    ) as folder:
        yield _write_and_read_back(spark, rows, folder)


def _get_current_workspace(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(_WORKSPACE_PROPERTY) or get_scratch_root(
        spark
    )


def _write_and_read_back(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
