"""Tests for row-level access control in the operations dashboard and its underlying reports."""

import inspect

import pytest
from muster.plans.dashboard import operations_dashboard
from muster.plans.registry import PLANS
from muster.storage.tables import StoredTable
from tests.support.exports import members
from tests.support.messy import generate_messy_tables
from tests.support.results import SQL_STATEMENTS, assert_matches_sql, assert_rows_equal

SCOPED_LISTS = [
    name
    for name, plan in PLANS.items()
    if {"collections", "principals"} <= inspect.signature(plan).parameters.keys()
]


def test_scoped_run_overwrites_panels_with_authorized_devices(
    spark, make_export, tmp_path
):
    source = make_export(
        collections=[{"collection_id": "Lyon", "granted_to": ["lyon-ops"]}],
        memberships=members("FLT00002", 1, 2) + members("Lyon", 2),
        devices=[
            {"device_id": n, "is_client": True, "client_version": f"v{n}"}
            for n in (1, 2)
        ],
    )
    operations_dashboard(spark, source, output=str(tmp_path))
    metrics_df = operations_dashboard(
        spark, source, output=str(tmp_path), principals=["Lyon-Ops"]
    )

    assert_rows_equal(
        metrics_df.where("n > 0"),
        [
            ("client_versions", "Servers", "v2", 1),
            ("health_scorecard", "Servers", "stale_clients", 1),
            ("health_scorecard", "Total", "stale_clients", 1),
        ],
    )
    stored_df = StoredTable(spark, f"{tmp_path}/client_versions").read()
    assert_rows_equal(stored_df, [("v2",)], "client_version")


@pytest.fixture(scope="module")
def granted_and_cut(make_export):
    """Build a full export granting access to even device IDs, and a copy filtered to those IDs."""
    tables = generate_messy_tables(seed=1)
    filtered_tables = {
        name: [row for row in tables[name] if row["device_id"] % 2 == 0]
        for name in ("devices", "memberships")
    }
    even_ids = {row["device_id"] for rows in filtered_tables.values() for row in rows}
    grant = {
        "collections": [
            *tables["collections"],
            {"collection_id": "even", "granted_to": ["eve"]},
        ]
    }
    return [
        make_export(
            **dataset
            | grant
            | {"memberships": dataset["memberships"] + members("even", *even_ids)}
        )
        for dataset in (tables, tables | filtered_tables)
    ]


@pytest.mark.parametrize("name", [*SCOPED_LISTS, "health_scorecard"])
def test_scoped_report_includes_only_authorized_devices(spark, granted_and_cut, name):
    full_source, filtered_source = granted_and_cut
    assert assert_matches_sql(
        PLANS[name](spark, full_source, principals=["Eve"]),
        filtered_source,
        SQL_STATEMENTS[name],
    )
