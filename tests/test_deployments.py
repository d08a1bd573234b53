"""Tests for the deployment report, using hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from muster.operators.deployments import REPORT_ORDER, machine_rollup
from muster.plans import deployments, deployments_sql
from muster.storage.tables import StoredTable
from tests.support.executions import executed_steps
from tests.support.exports import create_df, members
from tests.support.results import assert_matches_sql, assert_rows_equal


def make_asset(assignment_id, device_id, enforcement_state=2000, policy_id="P2"):
    return {
        "assignment_id": assignment_id,
        "policy_id": policy_id,
        "feed": "general",
        "device_id": device_id,
        "machine_name": f"PC{device_id}",
        "status_type": 2,
        "app_status_type": 2,
        "enforcement_state": enforcement_state,
    }


@pytest.fixture(scope="module")
def rollouts(make_export):
    def make_deployment(assignment_id, application, policy_id="P2"):
        return {
            "assignment_id": assignment_id,
            "application": application,
            "policy_id": policy_id,
        }

    return make_export(
        collections=[
            {
                "collection_id": "A",
                "deployments": [make_deployment("X", "Editor", "P1")],
            },
            {
                "collection_id": "B",
                "deployments": [
                    make_deployment("X", "Editor"),
                    make_deployment("Y", "Viewer"),
                ],
                "granted_to": ["ops"],
            },
        ],
        memberships=members("B", 2),
        app_assets=[
            make_asset("X", 1),
            make_asset("X", 1, 2001),
            make_asset("X", 3, 2000, "P1"),
            make_asset("Y", 2),
        ],
    )


def test_subtotals_deduplicate_machines_across_states(spark, rollouts):
    assert_rows_equal(
        deployments.deployment_rollup(spark, rollouts).where("assignment_id = 'X'"),
        [
            ("state", 2000, 1),
            ("state", 2001, 1),
            ("status", None, 1),
            ("total", None, 1),
        ],
        "grain enforcement_state n_machines",
    )


@pytest.mark.parametrize("are_distinct", [False, True])
def test_subtotals_handle_nulls_and_duplicate_rows(spark, are_distinct):
    schema = "assignment_id string, machine_name string, status string, enforcement_state int"
    rows = [("X", "a", None, None), ("X", "a", None, 1), ("X", "a", "Error", 1)] * 2
    rows += [("X", "", "Error", 1), ("X", None, "Error", 2), (None, None, "Error", 1)]
    assert_rows_equal(
        machine_rollup(create_df(spark, schema, rows), are_distinct),
        [
            ("X", "state", None, None, 1),
            ("X", "state", None, 1, 1),
            ("X", "state", "Error", 1, 2),
            ("X", "state", "Error", 2, 0),
            ("X", "status", None, None, 1),
            ("X", "status", "Error", None, 2),
            ("X", "total", None, None, 2),
            (None, "state", "Error", 1, 0),
            (None, "status", "Error", None, 0),
            (None, "total", None, None, 0),
        ],
    )
    assert_rows_equal(machine_rollup(create_df(spark, schema, []), are_distinct), [])


def find_machine_name_shuffles(spark, source):
    with executed_steps(spark) as plan_nodes:
        deployments.deployment_report(spark, source)
    return [
        node
        for node, _ in plan_nodes
        if node.startswith("Exchange") and "machine_name" in node
    ]


def test_machines_are_not_shuffled_once_per_grouping_set(spark, rollouts):
    shuffles = find_machine_name_shuffles(spark, rollouts)
    assert shuffles and not any("spark_grouping_id" in node for node in shuffles)


def test_details_are_sorted_and_deduplicated_in_one_shuffle(spark, rollouts):
    (shuffle,) = [
        node
        for node in find_machine_name_shuffles(spark, rollouts)
        if "error_code" in node
    ]
    assert "rangepartitioning" in shuffle


def test_status_names_are_resolved_after_details_shuffle(spark, rollouts):
    with executed_steps(spark) as plan_nodes:
        deployments.deployment_report(spark, rollouts)
    (status_projection,) = [node for node, _ in plan_nodes if "In_Progress" in node]
    sorts = [
        node
        for node, _ in plan_nodes
        if node.startswith("Sort ") and "error_code" in node
    ]
    assert "client_state_description" in status_projection
    assert sorts and not any("status#" in node for node in sorts)


@pytest.mark.parametrize(
    ("narrowing", "machines"),
    [
        ({"application": "Viewer"}, ["pc2"]),
        ({"collection": "A"}, ["pc1", "pc1"]),
        ({"principals": ["Ops"]}, ["pc2"]),
        ({"assignment": "Y"}, ["pc2"]),
        ({"application": "Viewer", "collection": "A"}, []),
    ],
)
def test_reports_apply_filters(spark, rollouts, narrowing, machines):
    for plan in (
        deployments.deployment_report,
        deployments.deployment_report_localized,
    ):
        assert_rows_equal(
            plan(spark, rollouts, **narrowing),
            [(name,) for name in machines],
            "machine_name",
        )
    expected = [(1,)] * len(set(machines))
    assert_rows_equal(
        deployments.deployment_status_share(spark, rollouts, **narrowing),
        expected,
        "n_machines",
    )
    rollup_df = deployments.deployment_rollup(spark, rollouts, **narrowing)
    assert_rows_equal(rollup_df.where("grain = 'total'"), expected, "n_machines")


def test_assignment_filter_is_pushed_down_to_scan(spark, rollouts, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    report_df = deployments.deployment_report_localized(spark, rollouts, assignment="Y")
    physical_plan = report_df._jdf.queryExecution().executedPlan().toString()
    (scan,) = [line for line in physical_plan.splitlines() if "/app_assets." in line]
    assert "EqualTo(assignment_id,Y)" in scan


def test_assignment_uses_max_policy_id_across_collections(spark, rollouts):
    assert_rows_equal(
        deployments.deployment_catalog(spark, rollouts),
        [
            ("Editor", "A", "X", "P2"),
            ("Editor", "B", "X", "P2"),
            ("Viewer", "B", "Y", "P2"),
        ],
        "application collection_id assignment_id policy_id",
    )


def make_feed_asset(feed, device_id, status_type, app_status_type, error_code=None):
    status_fields = {"status_type": status_type, "app_status_type": app_status_type}
    return {
        **make_asset("X", device_id),
        **status_fields,
        "feed": feed,
        "error_code": error_code,
        "info_code": 7,
    }


ONE_ASSIGNMENT = [
    {
        "collection_id": "A",
        "deployments": [
            {"assignment_id": "X", "application": "Editor", "policy_id": "P2"}
        ],
    }
]


def test_report_applies_feed_specific_rules(spark, make_export):
    included = [
        make_feed_asset("general", 1, 1, 1, 9),
        make_feed_asset("unmet", 2, 3, 3),
        make_feed_asset("unknown", 3, None, 1),
    ]
    included += [
        make_feed_asset("error", 1, 5, 5, -1),
        make_feed_asset("unmet", 1, 1, 1),
    ]
    excluded = [
        make_feed_asset("general", 4, 1, 2),
        make_feed_asset("general", 4, 5, 5, 9),
        make_feed_asset("unmet", 4, None, None),
    ]
    excluded += [
        make_feed_asset("error", 4, 5, 5),
        make_feed_asset("error", 4, 2, 2, 9),
        make_feed_asset("error", 4, 5, 1, 9),
    ]
    source = make_export(collections=ONE_ASSIGNMENT, app_assets=included + excluded)

    assert_rows_equal(
        deployments.deployment_report(spark, source),
        [
            ("pc1", 7, "Compliant", 2000, None),
            ("pc2", 7, "Requirements_Not_Met", 2000, None),
            ("pc3", 0, "Unknown", 4000, None),
            ("pc1", 7, "Error", 2000, -1),
        ],
        "machine_name info_code status enforcement_state error_code",
    )
    shares_df = deployments.deployment_status_share(spark, source)
    assert_rows_equal(shares_df, [(1, 0.25)] * 4, "n_machines machine_share")


def test_hotspots_break_ties_by_error_code_and_os_name(spark, make_export):
    device_ids_by_error = {40: [1, 2, 2, 9], 30: [9], 20: [2], 50: [1]}
    source = make_export(
        collections=ONE_ASSIGNMENT,
        devices=[{"device_id": 1, "os_name": "b"}, {"device_id": 2, "os_name": "Z"}],
        app_assets=[
            make_feed_asset("error", n, 5, 5, code)
            for code, ids in device_ids_by_error.items()
            for n in ids
        ],
    )
    assert_rows_equal(
        deployments.deployment_error_hotspots(spark, source),
        [
            ("Editor", 1, 40, 3, "Z"),
            ("Editor", 2, 20, 1, "Z"),
            ("Editor", 3, 30, 1, None),
        ],
    )


def test_report_writes_sorted_details_and_summary_tables(spark, messy, tmp_path):
    deployments.deployment_report(spark, messy, output=str(tmp_path))

    (details_dir,) = StoredTable(spark, f"{tmp_path}/details").folders()
    sort_keys = [
        [(row[name] is not None, row[name]) for name in REPORT_ORDER]
        for row in pq.read_table(details_dir).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    for table_name, query in [
        ("status_shares", deployments_sql.DEPLOYMENT_STATUS_SHARE),
        ("subtotals", deployments_sql.DEPLOYMENT_ROLLUP),
    ]:
        assert_matches_sql(
            StoredTable(spark, f"{tmp_path}/{table_name}").read(), messy, query
        )
