"""Tests for the OS census, signatures, user groups and scoping against hand-computed results."""

import pytest

from muster import Export
from muster.operators.scoping import filter_by_principals
from muster.plans import clients
from tests.support.exports import before_export, members
from tests.support.results import assert_rows_equal


def machine(device_id, os_name, os_build):
    base_row = {
        "device_id": device_id,
        "device_name": f"pc{device_id}",
        "directory_os": "known",
    }
    return {**base_row, "os_name": os_name, "os_build": os_build}


def test_servers_are_classified_as_2019_only_above_build_threshold(spark, make_export):
    builds = ["10.0.17763", "10.0.19042", None, "10.0.19042.4117"]
    source = make_export(
        devices=[machine(n, "NT Server 10.0", build) for n, build in enumerate(builds)]
    )
    assert_rows_equal(
        clients.os_census(spark, source),
        [
            ("WindowsServer2016", "1809", "Servers", 1),
            ("WindowsServer2019", "N/A", "Servers", 1),
            ("WindowsServer2016", "N/A", "Servers", 2),
        ],
    )


@pytest.mark.parametrize(("collapse", "n"), [(False, 2), (True, 1)])
def test_groups_with_equal_counts_collapse_only_when_enabled(
    spark, make_export, collapse, n
):
    os_names = ["NT Workstation 10.0", "NT Workstation 10.0 (Touch)"]
    source = make_export(
        devices=[machine(i, name, "10.0.19041") for i, name in enumerate(os_names)]
    )
    census_df = clients.os_census(spark, source, collapse_equal_counts=collapse)
    assert_rows_equal(census_df, [("Windows10", "20H1", "Workstations", n)])


def test_scan_counts_are_summed_across_gateways(spark, make_export):
    scans = [("cmg-a", 1), ("CMG-b", 11), ("cmg-a", 12), ("lan", 1)]
    devices = [
        {
            "device_id": n,
            "scan_location": location,
            "update_scan_at": before_export(hours=hours),
        }
        for n, (location, hours) in enumerate(scans)
    ]
    assert_rows_equal(
        clients.connectivity(spark, make_export(devices=devices)), [(2, 0, 0)]
    )


def test_other_bucket_sums_remaining_signatures_and_defaults_to_zero(
    spark, make_export
):
    versions = [f"v{n}" for n in range(3, 10) for _ in range(n)] + [None, None]
    source = make_export(
        collections=[
            {"collection_id": name, "metric_config": {"signatures": flag}}
            for name, flag in [("full", "TRUE"), ("empty", "true"), ("off", "true ")]
        ],
        memberships=members("full", *range(len(versions))) + members("off", 0),
        devices=[
            {"device_id": n, "antimalware": {"signature_version": version}}
            for n, version in enumerate(versions)
        ],
    )
    top_versions = [("full", rank, f"v{10 - rank}", 10 - rank) for rank in range(1, 6)]
    assert_rows_equal(
        clients.signature_versions(spark, source),
        [*top_versions, ("full", 6, "Other", 7), ("empty", 6, "Other", 0)],
        "collection_id place signature_version n",
    )


def test_user_group_devices_are_listed_once_per_account(spark, make_export):
    links = [
        {"device_name": "PC ", "is_active": True},
        {"device_name": "pc", "is_active": None},
    ]
    source = make_export(
        devices=[{"device_id": 1, "device_name": "pc"}],
        directory_users=[
            {"account_id": n, "user_groups": groups, "device_links": links}
            for n, groups in enumerate(
                [["Équipe", "ÉQUIPE"], ["équipe ", "other"], ["other"]]
            )
        ],
    )
    assert_rows_equal(
        clients.devices_of_user_group(spark, source, user_group="ÉQUIPE"),
        [("équipe", 0, 1), ("équipe", 1, 1)],
        "user_group account_id device_id",
    )


@pytest.mark.parametrize(
    ("principals", "device_ids"),
    [(None, [1, 2, 3, None]), ([], []), (["OPS "], [1, 2]), (["help", "nobody"], [2])],
)
def test_filters_arbitrary_table_by_principals(
    spark, make_export, principals, device_ids
):
    source = make_export(
        collections=[
            {"collection_id": "A", "granted_to": ["Ops"]},
            {"collection_id": "B", "granted_to": ["ops", "Help"]},
        ],
        memberships=members("A", 1, 2) + members("B", 2),
        downloads=[
            {"download_id": 1, "device_id": device_id} for device_id in (1, 2, 3, None)
        ],
    )
    export = Export(spark, source)
    visible_df = filter_by_principals(
        export.downloads, export.collections, export.memberships, principals
    )
    assert visible_df.columns == export.downloads.columns
    assert_rows_equal(
        visible_df, [(device_id,) for device_id in device_ids], "device_id"
    )


def test_deduplicates_devices_across_overlapping_grants(spark, make_export):
    grants = {"A": ["Ops", "ops ", " ", None], "B": ["OPS", "audit"]}
    source = make_export(
        collections=[
            {"collection_id": name, "granted_to": principals}
            for name, principals in grants.items()
        ],
        memberships=members("A", 1, 2, 9) + members("B", 1),
        devices=[{"device_id": n} for n in (1, 2, 3)],
    )
    expected = [("ops", 1, 2), ("ops", 2, 1), ("audit", 1, 1)]
    assert_rows_equal(
        clients.scoped_devices(spark, source), expected, "principal device_id n_grants"
    )
