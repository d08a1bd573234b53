"""Tests for atomic table writes and shared scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from muster.storage import tables
from muster.storage.scratch import (
    materialize,
    materialize_result,
    new_scratch_path,
    staged,
)
from muster.storage.tables import KeyedTable, LabelPartitionedTable, StoredTable
from tests.support.exports import create_df
from tests.support.results import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "label string, n int", pairs)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )

    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_overwrite_from_same_table_keeps_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.replace(spark.range(2))
    old_folders = table.folders()

    assert_rows_equal(table.replace(table.read().select(F.col("id") + 5)), [(5,), (6,)])
    assert_rows_equal(previous_df, [(0,), (1,)])
    assert table.obsolete_folders() == old_folders


def test_reading_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_appends_are_idempotent_and_can_be_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    table = StoredTable(spark, str(tmp_path))
    for step in (0, 1, 1, 2, 3, 0, 4):
        table.append(spark.range(step, step + 1), step)
    assert len(table.folders()) == 5

    table.compact()
    assert_rows_equal(table.read(), [(n,) for n in range(5)])
    assert len(table.folders()) == 2


def test_null_empty_and_path_unsafe_labels_use_separate_partitions(
    spark, rows, tmp_path
):
    labels = [None, "", "a", "A", "a/b=%41", "x" * 500]
    table = LabelPartitionedTable(spark, str(tmp_path))
    table.replace(rows(*((label, 1) for label in labels)))

    stored_df = table.replace_labels(rows(("", 2)), labels=["", "a"])
    assert_rows_equal(
        stored_df, [(None, 1), ("", 2), ("A", 1), ("a/b=%41", 1), ("x" * 500, 1)]
    )


def test_replace_labels_rejects_rows_outside_target_partitions(spark, rows, tmp_path):
    table = LabelPartitionedTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="label"):
        table.replace_labels(rows(("b", 1)), labels=["a"])
    assert not table.exists()


def test_concurrent_writes_preserve_all_label_partitions(spark, rows, tmp_path):
    def overwrite_partition(label):
        LabelPartitionedTable(spark, str(tmp_path)).replace_labels(
            rows((label, 1)), [label]
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(overwrite_partition, "abcdef"))
    assert_rows_equal(
        LabelPartitionedTable(spark, str(tmp_path)).read(),
        [(label, 1) for label in "abcdef"],
    )


@pytest.mark.parametrize("fan_in", [2, 16])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, rows, tmp_path, monkeypatch, fan_in
):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", fan_in)
    table = KeyedTable(spark, str(tmp_path), ["label"])
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.upsert(rows(("a", 3)), step=1, cleared=rows(("a", 0), ("b", 0), ("c", 0)))
    table.upsert(rows(("c", 4), ("c", 4)), step=2)
    table.upsert(rows(("a", 99)), step=2)
    table.compact()

    expected = [("a", 3), ("c", 4), ("c", 4), ("d", 1)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(
        table.read(only=rows(("a", 0), ("b", 0)).select("label")), [("a", 3)]
    )
    assert_rows_equal(table.replace(table.read()), expected)
    assert (table.current().last_step, len(table.folders())) == (2, 1)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert urlparse(file).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark, spark.range(1, numPartitions=1), "test") as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.getLocalProperty.return_value = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "test")


def test_materialize_result_deletes_intermediate_files(spark):
    files = []

    def compute():
        intermediate_df = materialize(spark.range(2), "step")
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert_rows_equal(materialize_result(spark, compute, "result"), [(0,), (1,)])
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
