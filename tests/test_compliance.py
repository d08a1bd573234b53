"""Tests for compliance status and the persisted snapshot, using hand-computed expected results."""

from datetime import datetime

import pytest

from muster.plans import changes, compliance
from muster.storage.tables import LabelPartitionedTable
from tests.support.exports import before_export, after_export, members
from tests.support.results import assert_rows_equal

LAST_METRIC = "Servers.Patching.Required.Last"
OVERALL_METRIC = "Servers.Patching.Required.Overall"

STATES = {
    "Compliant": 1,
    "Update is installed": 1,
    "Detection state unknown": 2,
    "Downloaded update": 4,
    "Update is required": 64,
    "Successfully installed update": 256,
    "Failed to install update": 1024,
    "General failure": 2048,
    "Unlisted state": None,
}
CODE_NAMES = [
    {
        "code_key": name,
        "topic": 500,
        "state_code": code,
        "state_name": name,
        "flag": flag,
    }
    for code, (name, flag) in enumerate(STATES.items())
]
NEW_UPDATE, OLD_UPDATE = 1, 2


def group(item_id, title, age_days, *update_ids):
    return {
        "item_id": item_id,
        "item_uid": f"uid{item_id}",
        "item_kind": "group",
        "title": title,
        "created_at": None if age_days is None else before_export(days=age_days),
        "relations": [
            {"to_uid": f"uid{update_id}", "relation_type": 1}
            for update_id in update_ids
        ],
    }


CATALOG = [
    {"item_id": NEW_UPDATE, "item_uid": "uid1", "item_kind": "update"},
    {"item_id": OLD_UPDATE, "item_uid": "uid2", "item_kind": "update"},
    group(10, "Servers Required Monthly", 5, NEW_UPDATE),
    group(11, "Servers Required Monthly", 35, OLD_UPDATE),
]


def profile(collection_id, label, **overrides):
    defaults = {
        "device_class": "Servers",
        "title_like": "%serv%req%month%",
        "newest_only": True,
    }
    return {
        "collection_id": collection_id,
        "profile": {"label": label, **defaults, **overrides},
    }


def server(device_id, **columns):
    return {
        "device_id": device_id,
        "device_name": f"srv{device_id}",
        "dns_domain": "dns",
        "netbios_name": f"SRV{device_id}",
        "computer": {"domain_name": "corp"},
        "os": {},
        "update_scan_at": before_export(days=1),
        **columns,
    }


def requires(device_id, state, update_id=NEW_UPDATE):
    code = list(STATES).index(state) if state in STATES else 99
    return dict(
        device_id=device_id, update_id=update_id, status=2, topic=500, state_code=code
    )


@pytest.fixture(scope="module")
def ten_servers(make_export):
    """Build an export with one collection of ten servers.

    Device 7 has no OS inventory, device 9 has no device record, and device 10 failed an old update.
    """
    return make_export(
        collections=[profile("A", LAST_METRIC)],
        memberships=members("A", *range(1, 11)),
        devices=[
            *map(server, (2, 3, 4, 5, 6, 8)),
            server(1, update_scan_at=None),
            server(7, os=None),
            server(10, update_scan_at=before_export(days=6)),
        ],
        update_catalog=CATALOG,
        code_names=CODE_NAMES,
        update_status=[
            requires(2, "Update is required"),
            requires(2, "Update is required"),
            requires(3, "Failed to install update"),
            requires(3, "Downloaded update"),
            requires(4, "Detection state unknown"),
            requires(4, "Update is required"),
            requires(5, "Update is installed"),
            requires(5, "Compliant"),
            requires(6, "Successfully installed update"),
            requires(7, "Failed to install update"),
            requires(8, "Unlisted state"),
            requires(10, "General failure", OLD_UPDATE),
        ],
    )


@pytest.fixture(scope="module")
def three_profiles(make_export):
    return make_export(
        collections=[
            profile("A", LAST_METRIC),
            profile("B", OVERALL_METRIC),
            profile("C", None),
        ],
        memberships=members("A", 1, 9) + members("B", 1, 2, 9) + members("C", 1),
        devices=[server(1), server(2)],
        update_catalog=CATALOG,
    )


def test_most_severe_state_determines_compliance(spark, ten_servers):
    assert_rows_equal(
        compliance.device_verdicts(spark, ten_servers),
        [
            (1, None, "Compliant"),
            (2, 64, "In Progress"),
            (3, 1028, "Failed"),
            (4, 66, "State Unknown"),
            (5, 1, "Compliant"),
            (6, 256, "In Progress"),
            (8, None, "Compliant"),
            (10, None, "Compliant"),
        ],
        "device_id state_mask compliance",
    )


def test_row_counts_are_per_state_and_exclude_null_device_names(spark, ten_servers):
    assert_rows_equal(
        compliance.compliance_counts(spark, ten_servers),
        [
            (LAST_METRIC, "Compliant", 5, 4),
            (LAST_METRIC, "Failed", 2, 1),
            (LAST_METRIC, "In Progress", 2, 2),
            (LAST_METRIC, "State Unknown", 2, 1),
            (LAST_METRIC, "Unknown", 1, 2),
        ],
    )


def test_members_without_inventory_fall_back_to_discovery_name(spark, ten_servers):
    assert_rows_equal(
        compliance.backfill_unknown(spark, ten_servers),
        [(7, "srv7.dns", "no_os"), (9, None, "no_device")],
        "device_id full_name reason",
    )


def test_reports_evidence_gaps_for_compliant_devices(spark, ten_servers):
    assert_rows_equal(
        compliance.compliance_evidence_gaps(spark, ten_servers),
        [
            (1, "never_scanned"),
            (5, "still_required"),
            (8, "still_required"),
            (10, "scan_too_old"),
        ],
        "device_id reason",
    )


def test_reports_evidence_gap_when_profile_matches_no_group(spark, make_export):
    source = make_export(
        collections=[profile("A", LAST_METRIC)],
        memberships=members("A", 1),
        devices=[server(1)],
    )
    assert_rows_equal(
        compliance.compliance_evidence_gaps(spark, source), [("no_group",)], "reason"
    )


def test_selects_update_groups_matching_profile(spark, make_export):
    source = make_export(
        collections=[
            profile("newest", LAST_METRIC, excludes=["%pilot%", None]),
            profile(
                "all",
                OVERALL_METRIC,
                excludes=["%pilot%"],
                also_like="%baseline",
                newest_only=None,
            ),
            profile("backslash", "path", title_like="c:\\%"),
        ],
        update_catalog=[
            group(1, "SERVERS required monthly", 5),
            group(2, "Servers Required Monthly", 5),
            group(3, "Servers Required Monthly", None),
            group(4, "Servers Required Monthly Pilot", 1),
            group(5, "Pilot Baseline", 1),
            group(6, "Baseline ", 1),
            group(7, "C:\\patches", 1),
        ],
    )
    assert_rows_equal(
        compliance.select_update_groups(spark, source),
        [
            ("newest", 2),
            ("all", 1),
            ("all", 2),
            ("all", 3),
            ("all", 5),
            ("backslash", 7),
        ],
        "collection_id group_id",
    )


def test_legacy_snapshot_depends_on_profile_order(spark, three_profiles):
    assert_rows_equal(
        compliance.compliance_snapshot_legacy(spark, three_profiles),
        [
            ("A", 1, "SRV1.corp", "Compliant"),
            ("A", 9, None, "Unknown"),
            ("B", None, "SRV1.corp", "Compliant"),
            ("B", None, "SRV2.corp", "Compliant"),
            ("B", 2, "srv2.dns", "Unknown"),
            ("C", 1, "SRV1.corp", "Compliant"),
        ],
        "collection_id device_id full_name compliance",
    )


def test_label_partitions_are_refreshed_and_cleared_independently(
    spark, three_profiles, tmp_path
):
    table_path = str(tmp_path)
    rerun_time = datetime(2024, 1, 30, 13, 0, 40)
    compliance.compliance_snapshot_refresh(spark, three_profiles, output=table_path)
    null_label_files = (
        LabelPartitionedTable(spark, table_path).read([None]).inputFiles()
    )

    for _ in range(2):
        compliance.compliance_snapshot_refresh(
            spark,
            three_profiles,
            output=table_path,
            run_time=rerun_time,
            labels=[LAST_METRIC],
            clear=[OVERALL_METRIC],
        )
        assert_rows_equal(
            compliance.snapshot_labels(spark, table_path),
            [
                (LAST_METRIC, 2, 2, rerun_time, datetime(2024, 1, 30, 13, 1)),
                (None, 1, 1, before_export(), before_export()),
            ],
        )
    assert (
        LabelPartitionedTable(spark, table_path).read([None]).inputFiles()
        == null_label_files
    )


def test_refresh_clears_label_partition_when_collection_is_empty(
    spark, three_profiles, make_export, tmp_path
):
    compliance.compliance_snapshot_refresh(spark, three_profiles, output=str(tmp_path))
    source_without_members = make_export(collections=[profile("A", LAST_METRIC)])
    snapshot_df = compliance.compliance_snapshot_refresh(
        spark, source_without_members, output=str(tmp_path)
    )
    assert_rows_equal(
        snapshot_df.select("label").distinct(), [(OVERALL_METRIC,), (None,)]
    )


def test_drill_down_reports_include_different_devices(spark, ten_servers):
    device_filter = "device_id in (1, 2, 7, 9, 10)"
    columns = "device_id update_id state_name"
    assert_rows_equal(
        compliance.required_update_states(spark, ten_servers).where(device_filter),
        [(2, 1, "Update is required"), (7, 1, "Failed to install update")],
        columns,
    )
    assert_rows_equal(
        compliance.device_update_states(spark, ten_servers).where(device_filter),
        [
            (1, None, "Up To Date"),
            (2, 1, "Update is required"),
            (10, None, "Up To Date"),
        ],
        columns,
    )


def test_collection_counts_use_configured_label(spark, make_export):
    def make_collection(collection_id, device_class, last, overall=None):
        metric_flags = {"updates_last": last, "updates_overall": overall}
        config = {"device_class": device_class, "metric_name": "m", **metric_flags}
        return {"collection_id": collection_id, "metric_config": config}

    metric_collections = [
        make_collection("C", "SERVERS", "TRUE"),
        make_collection("D", "Servers", "true ", "true"),
    ]
    metric_collections += [make_collection("E", None, "true", "true")]
    source = make_export(
        collections=[
            profile("A", LAST_METRIC),
            profile("B", OVERALL_METRIC, newest_only=False),
            *metric_collections,
        ],
        memberships=[
            row for collection_id in "ABCDE" for row in members(collection_id, 1, 2)
        ]
        + members("A", 3),
        devices=[server(1), server(2, netbios_name=None), server(3)],
        update_catalog=CATALOG,
        code_names=CODE_NAMES,
        update_status=[
            requires(1, state, OLD_UPDATE) for state in ("General failure", "Compliant")
        ],
    )
    assert_rows_equal(
        compliance.compliance_by_collection(spark, source),
        [("C", "m", "Compliant", 1, 2)],
    )
    assert_rows_equal(
        compliance.overall_compliance_by_collection(spark, source),
        [("D", "m", "Failed", 2, 1), ("D", "m", "Compliant", 0, 1)],
    )


def test_legacy_counts_differ_for_null_ids_and_previously_seen_members(
    spark, three_profiles
):
    differences_df = compliance.legacy_count_differences(spark, three_profiles)
    assert_rows_equal(
        differences_df,
        [
            (OVERALL_METRIC, "Compliant", 2, 2, 0, 2),
            (OVERALL_METRIC, "Unknown", 1, 0, 1, 1),
        ],
    )


def test_latest_change_event_determines_compliance(spark, make_export):
    def make_change_event(seq, hour, device_id, state, is_deleted=False):
        cdc_metadata = {
            "seq": seq,
            "changed_at": after_export(hours=hour),
            "is_deleted": is_deleted,
        }
        return {**requires(device_id, state), **cdc_metadata, "entity": "update"}

    source = make_export(
        collections=[profile("A", LAST_METRIC)],
        memberships=members("A", 1, 2, 3, 9),
        devices=[server(1), server(2), server(3)],
        update_catalog=CATALOG,
        code_names=CODE_NAMES,
        update_status=[requires(1, "General failure")],
        change_feed=[
            make_change_event(1, 2, 1, "General failure", is_deleted=True),
            make_change_event(2, 1, 1, "Update is required"),
            make_change_event(3, 1, 2, "General failure"),
            make_change_event(4, 1, 2, "Downloaded update"),
            make_change_event(5, 1, 9, "General failure"),
        ],
    )
    assert_rows_equal(
        changes.compliance_transitions(spark, source),
        [
            ("Failed", "Compliant", 1),
            ("Compliant", "In Progress", 1),
            ("Compliant", "Compliant", 1),
            ("Unknown", "Unknown", 1),
        ],
        "compliance_before compliance_after n_devices",
    )
    assert_rows_equal(
        changes.stream_compliance(spark, source),
        [
            (1, "Up To Date"),
            (2, "Downloaded update"),
            (3, "Up To Date"),
            (9, "Unknown"),
        ],
        "device_id state_name",
    )


def test_supports_large_number_of_profiles(spark, make_export):
    names = [f"C{n}" for n in range(1_001)]
    source = make_export(
        collections=[profile(name, name) for name in names],
        memberships=[row for name in [*names, "other"] for row in members(name, 1)],
        devices=[server(1)],
        update_catalog=CATALOG,
        code_names=CODE_NAMES,
        update_status=[requires(1, "General failure")],
    )
    assert_rows_equal(
        compliance.compliance_counts(spark, source),
        [(name, "Failed", 1, 1) for name in names],
    )
