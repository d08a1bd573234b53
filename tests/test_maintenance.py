"""Tests for maintenance windows, using hand-computed expected results."""

from datetime import datetime

from muster.operators.window_plans import PLAN_FIELDS
from muster.plans import maintenance
from muster.storage.tables import StoredTable
from tests.support.exports import before_export, after_export, members
from tests.support.results import assert_rows_equal


def make_maintenance_window(collection_id, *plan_values, **columns):
    return {
        "collection_id": collection_id,
        "window_plan": dict(zip(PLAN_FIELDS, plan_values)),
        **columns,
    }


def window(start_at, duration_min=60, name="old"):
    return {
        "window_name": name,
        "start_at": start_at,
        "duration_min": duration_min,
        "is_enabled": True,
    }


def test_windows_are_offset_from_patch_tuesday(spark, make_export):
    source = make_export(
        collections=[
            make_maintenance_window("A", 2015, 4, 4, 3, 1),
            make_maintenance_window("B", 2024, 10, 10, 0, 0),
        ]
    )
    assert_rows_equal(
        maintenance.patch_calendar(spark, source),
        [
            ("MW.April.Week1", datetime(2015, 4, 24, 0, 30), datetime(2015, 4, 24, 6)),
            (
                "MW.October.Week0",
                datetime(2024, 10, 8, 0, 30),
                datetime(2024, 10, 8, 6),
            ),
        ],
        "window_name start_at end_at",
    )


def test_window_preserves_wall_clock_times_across_dst_transition(spark, make_export):
    source = make_export(collections=[make_maintenance_window("A", 2024, 3, 3, -2, 0)])
    assert_rows_equal(
        maintenance.patch_calendar(spark, source),
        [(datetime(2024, 3, 10, 0, 30), datetime(2024, 3, 10, 6))],
        "start_at end_at",
    )


def test_computes_patch_tuesday_for_every_month_from_2000_to_2099(spark, make_export):
    plans = [
        make_maintenance_window(str(year), year, 1, 12, 0, 0)
        for year in range(2000, 2100)
    ]
    rows = maintenance.patch_calendar(spark, make_export(collections=plans)).collect()
    assert len(rows) == 1200
    for row in rows:
        start = row.start_at
        assert (start.month, start.isoweekday(), (start.day - 1) // 7) == (
            row.plan_month,
            2,
            1,
        )


def test_reset_reports_invalid_plans_and_removed_windows(spark, make_export, tmp_path):
    existing_windows = {"service_windows": [window(before_export(days=1)), None]}
    source = make_export(
        collections=[
            make_maintenance_window(
                "valid", 2024, 2, 2, 0, 0, collection_name="Servers", **existing_windows
            ),
            make_maintenance_window("backwards", 2024, 9, 2, 0, 0, **existing_windows),
            make_maintenance_window("incomplete", 2024, 1, 2, None, 0),
        ]
    )
    for _ in range(2):
        assert_rows_equal(
            maintenance.maintenance_window_reset(spark, source, output=str(tmp_path)),
            [("valid", "MW.February.Week0"), ("backwards", "old")],
            "collection_id window_name",
        )
    assert_rows_equal(
        StoredTable(spark, f"{tmp_path}/invalid_plans").read(),
        [
            ("backwards", "the months are no range within 1 to 12"),
            ("incomplete", "offset_days is missing"),
        ],
        "collection_id problem",
    )
    removed_df = StoredTable(spark, f"{tmp_path}/removed_windows").read()
    assert_rows_equal(removed_df, [("Servers", "old")], "collection_name window_name")


def test_upcoming_windows_refresh_uses_exclusive_bounds_and_writes_empty_result(
    spark, make_export, tmp_path
):
    windows = [
        window(after_export()),
        window(after_export(seconds=1), name="next"),
        window(after_export(days=14)),
    ]
    source = make_export(
        collections=[{"collection_id": "A", "service_windows": windows}]
    )
    table_path = str(tmp_path)

    upcoming_df = maintenance.upcoming_windows_refresh(spark, source, output=table_path)
    assert_rows_equal(upcoming_df, [("next",)], "window_name")
    maintenance.upcoming_windows_refresh(
        spark, source, output=table_path, run_time=after_export(days=20)
    )
    assert StoredTable(spark, table_path).read().isEmpty()


def test_adjacent_windows_merge_across_collections_before_filtering(spark, make_export):
    source = make_export(
        collections=[
            {
                "collection_id": "A",
                "service_windows": [
                    window(before_export(hours=2)),
                    window(before_export()),
                ],
            },
            {
                "collection_id": "B",
                "service_windows": [window(before_export(hours=1))] * 2,
            },
        ],
        memberships=members("A", 1, 2) + members("B", 1),
    )
    assert_rows_equal(
        maintenance.effective_device_windows(spark, source),
        [
            (1, before_export(hours=2), after_export(hours=1), 4),
            (2, before_export(), after_export(hours=1), 1),
        ],
    )


def test_classifies_readiness_at_window_boundaries(spark, make_export):
    start_times = [
        before_export(),
        before_export(hours=1),
        after_export(days=14, seconds=-1),
        after_export(days=14),
        None,
    ]
    source = make_export(
        collections=[
            {"collection_id": str(n), "service_windows": [window(start)]}
            for n, start in enumerate(start_times)
        ],
        memberships=[row for n in range(5) for row in members(str(n), n)],
        update_catalog=[
            {"item_id": n, "item_uid": str(n), "severity": n} for n in (6, 8)
        ],
        update_status=[
            {"device_id": n, "update_id": 8 if n < 5 else 6, "status": 2}
            for n in range(6)
        ],
    )
    assert_rows_equal(
        maintenance.patch_window_readiness(spark, source),
        enumerate(
            ["open_now", "only_past_windows", "within_14_days", "later", "no_windows"]
        ),
        "device_id readiness",
    )


def test_installs_outside_windows_treats_window_end_as_exclusive(spark, make_export):
    installs = [(1, 121), (1, 120), (1, 60), (1, 60), (1, 5), (2, 90), (3, 5)]
    source = make_export(
        collections=[
            {
                "collection_id": "A",
                "service_windows": [window(before_export(hours=2))] * 2,
            }
        ],
        memberships=members("A", 1, 2),
        update_status=[
            {
                "device_id": n,
                "update_id": 1,
                "status": 3,
                "changed_at": before_export(minutes=minutes),
            }
            for n, minutes in installs
        ],
    )
    assert_rows_equal(
        maintenance.installs_outside_windows(spark, source),
        [(1, 3, 2, before_export(minutes=5))],
    )
