"""Tests for query plans and results when fact tables cannot be broadcast or keys are skewed."""

import inspect
import re
from collections import Counter

import pytest
from muster.plans.registry import PLANS
from muster.scaling import graphs, joins
from muster.sources.schemas import SCHEMAS
from tests.support.executions import executed_steps
from tests.support.results import SQL_STATEMENTS, assert_matches_sql

# Plans without an `output` parameter do most of their work in the returned DataFrame.
REPORTS = [
    name
    for name in SQL_STATEMENTS
    if "output" not in inspect.signature(PLANS[name]).parameters
]
PER_COLLECTION_REPORTS = [
    name
    for name in SQL_STATEMENTS
    if "collections" in inspect.signature(PLANS[name]).parameters
]

FACT_TABLES_PATTERN = "|".join(
    SCHEMAS.keys() - {"collections", "update_catalog", "code_names"}
)
SKEWED_KEYS = {"collection_id", "update_id", "assignment_id", "boundary_group", "topic"}


@pytest.fixture
def no_automatic_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_fact_scan_ancestors(plan):
    """Yield the ancestor operators of each fact table scan, nearest first."""
    ancestors = []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [entry for entry in ancestors if entry[0] < depth]
        if operator.startswith("FileScan") and re.search(
            rf"/({FACT_TABLES_PATTERN})\.parquet", line
        ):
            yield [name for _, name in reversed(ancestors)]
        ancestors.append((depth, operator))


@pytest.mark.parametrize("name", REPORTS)
def test_plan_avoids_unscalable_operators(spark, sample, no_automatic_broadcast, name):
    plan = get_physical_plan(PLANS[name](spark, sample))

    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InPandas", plan)
    for ancestors in get_fact_scan_ancestors(plan):
        assert not any(step.startswith("BroadcastExchange") for step in ancestors)
        for step in ancestors:
            if re.match(r"\w*Aggregate|WindowGroupLimit", step):
                break
            if step.startswith("Exchange"):
                shuffle_keys = set(re.findall(r"(\w+)#", step))
                assert shuffle_keys - SKEWED_KEYS, f"raw rows pile up in {step}"


def test_device_verdicts_shuffles_each_fact_table_once(
    spark, sample, no_automatic_broadcast
):
    plan = get_physical_plan(PLANS["device_verdicts"](spark, sample))
    shuffle_keys = [
        [
            re.findall(r"(\w+)#", step)
            for step in ancestors
            if step.startswith("Exchange")
        ]
        for ancestors in get_fact_scan_ancestors(plan)
    ]
    assert shuffle_keys == [[["device_id"]]] * 3
    assert "EqualTo(status,2)" in plan and "In(collection_id" in plan
    assert "option_files" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "component_errors",
        "deployment_report_localized",
        "device_health_profile",
        "devices_of_user_group",
        "duplicate_device_clusters",
        "failing_content_demand",
        "fatal_error_last_download",
        "health_scorecard",
        "installs_outside_windows",
        "update_status_merge",
    ],
)
def test_result_matches_sql_with_hot_keys(spark, messy, monkeypatch, name):
    for module in (joins, graphs):
        monkeypatch.setattr(module, "MIN_HOT_ROWS", 4)
    assert_matches_sql(PLANS[name](spark, messy), messy, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name", ["stream_compliance", "stream_component_errors", "scoped_devices"]
)
def test_result_matches_sql_with_broadcast_disabled(
    spark, messy, no_automatic_broadcast, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(PLANS[name](spark, messy), messy, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", PER_COLLECTION_REPORTS)
def test_collection_filter_is_pushed_down_to_scan(
    spark, messy, no_automatic_broadcast, name
):
    result_df = PLANS[name](spark, messy, collections=["FLT00001", "FLT00005"])

    (scan,) = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if "/memberships." in line
    ]
    assert "In(collection_id" in scan
    expected_sql = f"SELECT * FROM ({SQL_STATEMENTS[name]}) WHERE collection_id IN ('FLT00001', 'FLT00005')"
    assert_matches_sql(result_df, messy, expected_sql)


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        (
            "operations_dashboard",
            {"devices": 3, "memberships": 2, "status_messages": 2, "site_systems": 2},
        ),
        ("update_metrics_poll", {"devices": 3, "memberships": 4}),
        ("client_metrics_poll", {"devices": 3}),
        ("compliance_snapshot_refresh", {}),
        ("deployment_report", {}),
        ("backup_inventory_publish", {}),
        ("update_status_merge", {"change_feed": 2}),
        ("device_changes_merge", {}),
    ],
)
def test_job_stays_within_fact_table_scan_limits(
    spark, sample, no_automatic_broadcast, name, most_scans
):
    with executed_steps(spark) as steps:
        PLANS[name](spark, sample).count()

    assert not any(
        re.match("CartesianProduct|.*Python", step.description) for step in steps
    )
    descriptions = "".join(step.description for step in steps if step.n_rows)
    counts = Counter(re.findall(rf"/({FACT_TABLES_PATTERN})\.parquet", descriptions))
    assert counts and all(
        n <= most_scans.get(table, 1) for table, n in counts.items()
    ), counts
