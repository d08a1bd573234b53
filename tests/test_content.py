"""Tests for content distribution, using hand-computed expected results."""

from datetime import datetime

from muster.plans import content
from tests.support.results import assert_rows_equal

GIGABYTE = 2**30


def point(server_path, states, **columns):
    packages = [
        {"package_id": "K", "package_type": 0, "package_state": state}
        for state in states
    ]
    return {"server_path": server_path, "packages": packages, **columns}


def make_download(**columns):
    return {"download_id": 1, "download_type": 0, "boundary_group": "Lyon", **columns}


def test_distribution_point_is_counted_once_per_state(spark, make_export):
    source = make_export(
        site_systems=[
            point('["Display=\\\\dp1.example"]', [0, 0, 1, 3, 6]),
            point("no dot", [3]),
        ]
    )
    assert_rows_equal(content.distribution_totals(spark, source), [(1, 3, 1, 1, 2)])
    dp_names_df = (
        content.distribution_status(spark, source).select("dp_name").distinct()
    )
    assert_rows_equal(dp_names_df, [("DP1",), (None,)])
    failing_df = content.distribution_breakdown(spark, source, failing_only=True)
    assert_rows_equal(failing_df, [("In Progress", 1, 1, 0), ("Error", 2, 0, 3)])


def test_download_volume_uses_inclusive_bounds_and_truncates_after_summing(
    spark, make_export
):
    download_sizes = [
        (datetime(2024, 1, 23), 0.75),
        (datetime(2024, 1, 30), 0.75),
        (datetime(2024, 1, 30, 0, 0, 1), 5),
    ]
    source = make_export(
        downloads=[
            make_download(
                source_type=4, started_at=started_at, byte_count=int(size_gb * GIGABYTE)
            )
            for started_at, size_gb in download_sizes
        ]
    )
    assert_rows_equal(content.download_volume(spark, source), [(0, 0, 1, 0)])


def test_demand_deduplicates_devices_across_boundary_groups(spark, make_export):
    device_groups = [
        (1, "Lyon"),
        (1, "Oslo"),
        (2, "Oslo"),
        (None, "Lyon"),
        (None, "Oslo"),
        (3, "Rome"),
    ]
    source = make_export(
        site_systems=[
            point("both", [3, 6], boundary_groups=["Lyon", "Oslo", "Oslo"]),
            point("one", [3], boundary_groups=["Lyon"]),
            point("none", [3]),
        ],
        downloads=[
            make_download(
                device_id=device_id, boundary_group=group, package_id="K", byte_count=10
            )
            for device_id, group in device_groups
        ],
    )
    assert_rows_equal(
        content.failing_content_demand(spark, source),
        [("both", 2, 50), ("one", 1, 20), ("none", 0, 0)],
        "server_path n_devices demand_bytes",
    )


def make_download_with_bytes(
    started_at, source_type, byte_count, device_id=1, download_type=0
):
    columns = {
        "source_type": source_type,
        "byte_count": byte_count,
        "download_type": download_type,
    }
    return make_download(
        boundary_group="Lyon", started_at=started_at, device_id=device_id, **columns
    )


def test_boundary_group_profile_uses_inclusive_bounds_and_keeps_idle_groups(
    spark, make_export
):
    window_start = datetime(2024, 1, 23)
    window_end = datetime(2024, 1, 30)
    roles = [
        {"role_type": 3, "resource_type": resource_type}
        for resource_type in ("windows azure ", "Server", None)
    ]
    source = make_export(
        downloads=[
            *[make_download_with_bytes(window_start, 1, 1)] * 2,
            make_download_with_bytes(window_end, 5, 10),
            make_download_with_bytes(window_end, 9, 100, device_id=2),
            make_download_with_bytes(window_end, 3, None),
            make_download_with_bytes(
                window_end.replace(second=1), 4, 1_000, device_id=3
            ),
            make_download_with_bytes(window_end, 4, 1_000, download_type=1),
        ],
        devices=[{"device_id": n, "is_super_peer": n != 2} for n in (1, 2, 3)],
        site_systems=[
            point("a", [], boundary_groups=["lyon", "lyon", None], site_roles=roles)
        ],
    )
    assert_rows_equal(
        content.boundary_group_profile(spark, source),
        [("Lyon", 112, 2, 0, 0, 10, 1, 0, 0), ("lyon", 0, 0, 0, 0, 0, 0, 2, 2)],
    )


def test_offload_trend_uses_rolling_window_of_seven_calendar_days(spark, make_export):
    daily_downloads = [(1, 3, 10), (7, 4, 30), (7, 5, -5), (8, 5, 20)]
    source = make_export(
        downloads=[
            make_download_with_bytes(datetime(2024, 1, day), *args)
            for day, *args in daily_downloads
        ]
    )
    assert_rows_equal(
        content.content_offload_trend(spark, source),
        [(1, 10, 10, 10, 1.0), (7, 30, 0, 40, 0.25), (8, 20, 20, 50, 0.4)],
        "day(download_date) total_bytes offloaded_bytes week_bytes week_offload_share",
    )
