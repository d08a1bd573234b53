"""Tests for agent health and device identity, using hand-computed expected results."""

from datetime import datetime

from muster.operators.status_log import ERROR_SEVERITY
from muster.plans import health, status_log
from tests.support.exports import before_export, after_export, members
from tests.support.results import assert_rows_equal


def test_recent_installs_use_hour_boundaries_and_include_future_timestamps(
    spark, make_export
):
    assigned_times = [
        datetime(2024, 1, 29, 12),
        datetime(2024, 1, 29, 11, 59, 59),
        after_export(days=1),
        None,
    ]
    source = make_export(
        collections=[{"collection_id": "A"}, {"collection_id": "empty"}],
        memberships=members("A", *range(4)),
        devices=[
            {"device_id": n, "assigned_at": time}
            for n, time in enumerate(assigned_times)
        ],
    )
    assert_rows_equal(health.recent_installs(spark, source), [("A", 2), ("empty", 0)])


def test_client_is_stale_when_scan_or_discovery_is_missing(spark, make_export):
    cutoff = before_export(days=14)
    fresh_client = {
        "is_client": True,
        "hardware_scan_at": cutoff,
        "software_scan_at": cutoff,
    }
    source = make_export(
        memberships=members("A", 1, 2, 3),
        devices=[
            {
                **fresh_client,
                "device_id": 1,
                "discovered_at": [before_export(days=90), None, cutoff],
            },
            {
                **fresh_client,
                "device_id": 2,
                "discovered_at": [cutoff],
                "software_scan_at": None,
            },
            {**fresh_client, "device_id": 3, "discovered_at": []},
        ],
    )
    assert_rows_equal(health.stale_clients(spark, source), [(2,), (3,)], "device_id")


def test_detects_duplicate_macs_across_collections_and_within_device(
    spark, make_export
):
    source = make_export(
        memberships=members("A", 1, 3),
        devices=[
            {"device_id": 1, "macs": ["AA:01 ", None, "aa-01"]},
            {"device_id": 2, "macs": ["aa:01", None]},
            {"device_id": 3, "macs": ["bb", "BB"]},
        ],
    )
    assert_rows_equal(
        health.duplicate_macs(spark, source),
        [(1, "aa:01", 1, 2), (3, "bb", 2, 2)],
        "device_id mac n_listed n_fleet",
    )


def test_identity_drift_emits_one_row_per_site_and_ignores_case(spark, make_export):
    device = {
        "device_id": 1,
        "device_name": "new",
        "sites": ["P01", "p01", None],
        "identity_current": {"device_name": "NEW "},
        "identity_history": [{"device_name": "old"}, {"device_name": None}, None],
    }
    source = make_export(memberships=members("A", 1), devices=[device])
    assert_rows_equal(
        health.identity_drift(spark, source),
        [("new", "old", "p01"), ("new", "old", None)],
        "device_name previous_name site_code",
    )


def test_scorecard_total_counts_device_once_per_class(spark, make_export):
    source = make_export(
        memberships=members("S", 1) + members("W", 1),
        devices=[{"device_id": 1, "netbios_name": "PC"}],
        status_messages=[{"record_id": 1, "machine": "pc ", "message_code": 669}] * 2,
    )
    scorecard_df = health.health_scorecard(spark, source, servers="S", workstations="W")
    assert scorecard_df.count() == 5
    assert_rows_equal(scorecard_df.where("total > 0"), [("fatal_errors", 2, 2, 4)])


def test_clusters_link_macs_and_guids_transitively_and_skip_frequent_values(
    spark, make_export
):
    base_devices = [
        {"device_id": 1, "macs": ["a"], "hardware_scan_at": before_export(days=1)},
        {
            "device_id": 2,
            "macs": ["A "],
            "guid": "g",
            "hardware_scan_at": before_export(days=2),
        },
        {"device_id": 3, "guid": "G"},
        {"device_id": 4, "macs": ["g", ""], "guid": "a"},
    ]
    devices_at_limit = [
        {"device_id": n, "macs": ["twenty", "twenty", ""]} for n in range(100, 120)
    ]
    devices_over_limit = [
        {"device_id": n, "macs": ["virtual"]} for n in range(200, 221)
    ]
    source = make_export(devices=base_devices + devices_at_limit + devices_over_limit)
    assert_rows_equal(
        health.duplicate_device_clusters(spark, source),
        [(n, 1, 3, n == 1) for n in (1, 2, 3)]
        + [(n, 100, 20, n == 119) for n in range(100, 120)],
    )


def test_fatal_error_matches_latest_download_within_one_day_lookback(
    spark, make_export
):
    def make_download(download_id, package_id, age_hours):
        base_fields = {"device_id": 1, "started_at": before_export(hours=age_hours)}
        return {**base_fields, "download_id": download_id, "package_id": package_id}

    error_times = [
        before_export(hours=51),
        before_export(hours=50),
        before_export(hours=26),
        before_export(hours=26, seconds=-1),
    ]
    source = make_export(
        devices=[{"device_id": 1, "netbios_name": "pc"}],
        status_messages=[
            {"record_id": n, "machine": "PC", "message_code": 669, "logged_at": time}
            for n, time in enumerate(error_times)
        ],
        downloads=[
            make_download(1, "A", 50),
            make_download(2, None, 50),
            make_download(2, "C", 50),
            make_download(2, "B", 50),
        ],
    )
    assert_rows_equal(
        health.fatal_error_last_download(spark, source),
        [(0, None, None), (1, 2, "B"), (2, 2, "B"), (3, None, None)],
        "record_id download_id package_id",
    )


def test_push_error_ranking_includes_zero_and_null_codes(spark, make_export):
    error_codes = [9, 9, None, 0, 5, 3, 7]
    source = make_export(
        memberships=members("A", *range(8)) + members("B", 2, 3, 7),
        devices=[
            {"device_id": n, "push": {"error_code": code}}
            for n, code in enumerate(error_codes)
        ]
        + [{"device_id": 7}],
    )
    top_errors_a = [
        ("A", 1, 9, 2),
        ("A", 2, 0, 1),
        ("A", 3, 3, 1),
        ("A", 4, 5, 1),
        ("A", 5, 7, 1),
    ]
    assert_rows_equal(
        health.top_push_errors(spark, source),
        [*top_errors_a, ("B", 1, 0, 1), ("B", 2, None, 1)],
    )


def test_failed_evaluations_are_listed_even_without_results(spark, make_export):
    def make_device(device_id, last_evaluation, *check_guids):
        results = [{"check_guid": guid} for guid in check_guids]
        return {
            "device_id": device_id,
            "last_evaluation": last_evaluation,
            "health_results": results,
        }

    translations = [
        {"locale": "de-DE", "wording": text} for text in ("dienst", "Dienst", None)
    ]
    source = make_export(
        memberships=members("A", 1, 3) + members("A", 2, member_name=None),
        devices=[
            make_device(1, 2, "G1", "g1 ", "G2"),
            make_device(2, 2),
            make_device(3, 1, "G1"),
        ],
        code_names=[{"code_key": "G1", "translations": translations}],
    )
    failed_checks_df = health.failed_health_checks(spark, source)
    assert_rows_equal(
        failed_checks_df,
        [(1, "G1"), (1, "g1 "), (1, "G2"), (2, None)],
        "device_id check_guid",
    )
    assert_rows_equal(
        health.failed_check_counts(spark, source),
        [("A", "g1", "Dienst", 2), ("A", "g2", "g2", 1), ("A", None, None, 0)],
    )


def test_component_errors_count_once_per_registration_with_one_day_lookback(
    spark, make_export
):
    def make_error(machine, logged_at, message_code=1, severity=ERROR_SEVERITY):
        base_fields = {
            "record_id": 1,
            "site_code": "p01 ",
            "machine": machine,
            "component": "SENDER",
        }
        return {
            **base_fields,
            "logged_at": logged_at,
            "message_code": message_code,
            "severity": severity,
        }

    included = [
        make_error("A", before_export(hours=24, seconds=-1)),
        make_error("a", after_export(days=9)),
        make_error("b", before_export(), None),
    ]
    excluded = [
        make_error("a", before_export(hours=24)),
        make_error("a", before_export(), severity=0),
        make_error("c", before_export()),
    ]
    source = make_export(
        status_messages=included + excluded,
        site_systems=[
            {
                "server_path": name,
                "site_code": "P01",
                "machine": name,
                "components": ["sender"] * n,
            }
            for name, n in (("a", 1), ("b", 3))
        ],
    )
    assert_rows_equal(
        status_log.component_errors(spark, source),
        [("p01", "a", "sender", 1, 2, 5), ("p01", "b", "sender", None, 3, 5)],
    )


def test_triage_reports_device_and_package_for_failure_after_download(
    spark, make_export
):
    fatal_error = {
        "record_id": 1,
        "machine": "PC ",
        "message_code": 669,
        "logged_at": before_export(minutes=5),
    }
    download = {
        "download_id": 1,
        "package_id": "K",
        "started_at": before_export(minutes=6),
        "download_type": 0,
    }
    failed_asset = {
        "assignment_id": "X",
        "device_id": 1,
        "feed": "error",
        "status_type": 5,
    }
    source = make_export(
        devices=[
            {"device_id": 1, "netbios_name": "pc", "last_evaluation": 2},
            {"device_id": 2},
        ],
        memberships=members("A", 1) + members("B", 1),
        update_status=[
            {"device_id": 1, "update_id": n, "status": n} for n in (2, 2, 3)
        ],
        status_messages=[
            fatal_error,
            fatal_error,
            {"record_id": 2, "machine": "pc", "logged_at": before_export()},
        ],
        app_assets=[
            failed_asset,
            failed_asset,
            {**failed_asset, "assignment_id": "Y", "feed": "general"},
        ],
        downloads=[{**download, "device_id": 1, "byte_count": 4}] * 2
        + [{**download, "device_id": 2}],
    )
    assert_rows_equal(
        health.device_health_profile(spark, source),
        [
            (1, None, 2, 1, 1, before_export(), 1, 8, True),
            (2, None, 0, 0, 0, None, 0, 0, False),
        ],
    )
    assert_rows_equal(health.suspect_packages(spark, source), [("K", 2, 1, 1, 0.5)])
