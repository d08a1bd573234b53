"""Tests for the jobs that publish metrics in line protocol."""

from pathlib import Path

import pytest

from muster.plans import metrics
from muster.plans.compliance import compliance_snapshot_refresh
from muster.plans.maintenance_sql import UPCOMING_WINDOWS_REFRESH
from muster.storage.tables import StoredTable
from tests.support.exports import after_export, members
from tests.support.results import assert_matches_sql, assert_rows_equal


def read_output_lines(spark, table_path):
    (folder,) = StoredTable(spark, str(table_path)).folders()
    files = Path(folder).rglob("part-*.txt")
    return sorted(line for file in files for line in file.read_text().splitlines())


def test_rerun_overwrites_lines_for_same_run_time(spark, messy, make_export, tmp_path):
    clients = [("5.0, a=b", 1), ("5.0,\na=b", 3), ("", 1), (None, 1)]
    source = make_export(
        memberships=members("S", *range(4)),
        devices=[
            {
                "device_id": n,
                "is_client": True,
                "client_version": version,
                "client_type": client_type,
            }
            for n, (version, client_type) in enumerate(clients)
        ],
    )
    metrics.client_metrics_poll(spark, messy, output=str(tmp_path))
    metrics.client_metrics_poll(spark, source, output=str(tmp_path), servers="S")

    assert read_output_lines(spark, tmp_path / "lines" / "2024-01-30T12-30-00") == [
        "Clients CMG_Updates_Scan=0,CMG_Clients=0,MP_Clients=0",
        "Content_WKS BranchCache=0,CloudDP=0,DP=0,PeerCache=0",
        "DistributionPoints DP_OK=0,DP_In_Progress=0,DP_Error=0",
        "Servers Count=2",
        "Servers,ClientVersion=5.0\\,\\ a\\=b Count=2",
    ]


def test_failed_query_publishes_nothing(spark, make_export, tmp_path):
    source = make_export()
    metrics.client_metrics_poll(spark, source, output=str(tmp_path))
    # Simulate a corrupt part file in the export.
    (Path(source) / "downloads.parquet" / "second.parquet").write_bytes(
        b"not a parquet file"
    )

    with pytest.raises(Exception, match="second.parquet"):
        metrics.client_metrics_poll(
            spark, source, output=str(tmp_path), run_time=after_export(minutes=1)
        )
    assert not StoredTable(spark, f"{tmp_path}/lines/2024-01-30T12-31-00").exists()


def test_update_poll_uses_settings_file_and_stored_snapshot(spark, sample, tmp_path):
    label = "Servers.Patching.Required.Last"
    snapshot_path = str(tmp_path / "snapshot")
    compliance_snapshot_refresh(spark, sample, output=snapshot_path, labels=[label])
    settings_path = tmp_path / "settings.csv"
    settings_path.write_text(
        "CollID,CollType,FilterName,UpdatesLast,UpdatesOverall,SCEP\n"
        "FLT00002,Servers,Hosts,True,True,False\n"
        "FLT00003,Workstations,Desks,False,True,True\n"
    )
    lines_df = metrics.update_metrics_poll(
        spark,
        sample,
        output=str(tmp_path),
        settings=str(settings_path),
        snapshot=snapshot_path,
    )

    measurements = {row.line.split(" ")[0].split(",")[0] for row in lines_df.collect()}
    assert measurements == {label, "Hosts.Last", "Desks.SCEP"}
    windows_df = StoredTable(spark, f"{tmp_path}/upcoming_windows").read()
    assert_matches_sql(windows_df, sample, UPCOMING_WINDOWS_REFRESH)


def test_export_supports_custom_measurement_tags_and_fields(
    spark, make_export, tmp_path
):
    source = make_export(
        devices=[
            {
                "device_id": 1,
                "vm_host": "rack 1",
                "is_super_peer": True,
                "client_state": -2,
            },
            {"device_id": 2, "vm_host": "", "is_super_peer": False},
            {"device_id": 3, "vm_host": "no fields"},
        ]
    )
    lines_df = metrics.metric_lines_export(
        spark,
        source,
        output=str(tmp_path),
        measurement="Virtual guests",
        tags={"On host": "vm_host"},
        fields={"Peer": "is_super_peer", "State": "client_state"},
    )
    expected = [
        "Virtual\\ guests,On\\ host=rack\\ 1 Peer=1,State=-2",
        "Virtual\\ guests Peer=0",
    ]
    assert_rows_equal(lines_df, enumerate(expected, start=1))
    assert read_output_lines(spark, tmp_path) == sorted(expected)
