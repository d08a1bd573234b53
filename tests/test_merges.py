"""Tests for merging multiple change feed batches into the same stored tables."""

from muster import Export
from muster.plans import changes
from muster.sources.schemas import get_declared_schema
from muster.storage.tables import StoredTable
from tests.support.exports import after_export
from tests.support.results import assert_rows_equal


def change(seq, hour, entity, device_id, is_deleted=False, **values):
    key = {"seq": seq, "entity": entity, "device_id": device_id}
    return {
        **key,
        "changed_at": after_export(hours=hour),
        "is_deleted": is_deleted,
        **values,
    }


def test_late_arriving_change_does_not_undo_deletion(spark, make_export, tmp_path):
    base_rows = [{"device_id": n, "update_id": 1, "status": 2} for n in (1, 2, 3, 3)]
    first_batch = [
        change(1, 5, "update", 1, True, update_id=1),
        change(2, 5, "update", 2),
    ]
    second_batch = [
        change(3, 1, "update", 1, update_id=1, status=3),
        change(4, 1, "update", 2, update_id=1, status=3),
        change(5, 1, "update", 2),
    ]
    for batch in (first_batch, second_batch, second_batch):
        source = make_export(update_status=base_rows, change_feed=batch)
        merged_df = changes.update_status_merge(spark, source, output=str(tmp_path))

    assert_rows_equal(
        merged_df, [(2, 3, 4), (3, 2, None), (3, 2, None)], "device_id status seq"
    )
    assert_rows_equal(
        StoredTable(spark, f"{tmp_path}/quarantine").read(), [(2,), (5,)], "seq"
    )


def test_upsert_after_delete_preserves_other_device_columns(
    spark, make_export, tmp_path
):
    base_rows = [
        {"device_id": 1, "device_name": "old", "os_name": "NT", "macs": ["aa"]}
    ]
    deletes = [change(1, 1, "device", 1, True)]
    upserts = [
        change(2, 2, "device", 1, device={"device_name": "new"}),
        change(3, 2, "device", 2),
    ]
    for batch in (deletes, upserts, upserts):
        source = make_export(devices=base_rows, change_feed=batch)
        changes.device_changes_merge(spark, source, output=str(tmp_path))

    stored_df = StoredTable(spark, f"{tmp_path}/devices").read()
    assert stored_df.columns == [*get_declared_schema("devices").names, "origin"]
    assert_rows_equal(
        stored_df,
        [(1, "new", None, "aa", "updated"), (2, None, None, None, "inserted")],
        "device_id device_name os_name macs[0] origin",
    )


def test_merged_status_is_readable_as_export(spark, make_export, tmp_path):
    base_rows = [
        {"device_id": n, "update_id": 1, "checked_at": after_export()} for n in (1, 2)
    ]
    source = make_export(
        update_status=base_rows, change_feed=[change(1, 5, "update", 2, update_id=1)]
    )
    changes.update_status_merge(spark, source, output=str(tmp_path))

    merged_df = Export(spark, str(tmp_path)).update_status
    assert_rows_equal(
        merged_df,
        [(1, after_export()), (2, after_export(hours=5))],
        "device_id checked_at",
    )
