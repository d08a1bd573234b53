"""Tests for building the backup inventory from an export or a directory of option files."""

from muster.plans.backup import (
    backup_inventory_publish,
    backup_server_load,
    inventory_freshness,
)
from muster.storage.tables import StoredTable
from tests.support.exports import before_export
from tests.support.results import assert_rows_equal


def test_inventory_becomes_stale_at_48_hours(spark, make_export):
    def make_option_files(*timestamps):
        return [
            {"file_path": "C:\\dsm.opt", "collected_at": timestamp}
            for timestamp in timestamps
        ]

    source = make_export(
        devices=[
            {
                "device_id": 1,
                "option_files": make_option_files(
                    before_export(hours=47, minutes=59), None
                ),
            },
            {
                "device_id": 2,
                "option_files": make_option_files(
                    before_export(hours=1), before_export(hours=48)
                ),
            },
            {"device_id": 3},
        ]
    )
    assert_rows_equal(
        inventory_freshness(spark, source),
        [(1, True), (2, False), (3, False)],
        "device_id is_fresh",
    )


def test_parses_option_near_end_of_large_file(spark, make_export):
    body = "* filler\r\n" * 50_000 + "* tcpport was 1400 \t\rTCPPORT 1500"
    source = make_export(
        devices=[
            {"device_id": 1, "option_files": [{"file_path": "DSM_Y.OPT", "body": body}]}
        ]
    )
    inventory_df = backup_inventory_publish(spark, source)
    assert_rows_equal(inventory_df, [("1400", None)], "tcp_port server_address")


def test_publishing_from_option_folder_overwrites_inventory(
    spark, make_export, messy, tmp_path
):
    # The invalid UTF-8 bytes are synthetic and simulate a corrupt file.
    files = {
        "BÜRO 1/C/Backup Agent/dsm.opt": b"TCPPort 1500\r\nTCPServeraddress vault\r\n",
        "BÜRO 1/D/DSM_M.OPT": b"\xff\xfe\x00junk\ntcpport\t1501",
        "BÜRO 1/D/other.opt": b"tcpport 9",
        "stranger/dsm_y.opt": b"nothing here",
    }
    for name, content in files.items():
        path = tmp_path / "collected files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    table_path = str(tmp_path / "inventory")
    backup_inventory_publish(spark, messy, output=table_path)

    source = make_export(devices=[{"device_id": 1, "device_name": "Büro 1"}])
    backup_inventory_publish(
        spark,
        source,
        output=table_path,
        option_folder=str(tmp_path / "collected files"),
    )
    assert_rows_equal(
        StoredTable(spark, table_path).read().drop("published_at"),
        [
            (1, "Büro 1", "C\\Backup Agent\\dsm.opt", "1500", "vault"),
            (1, "Büro 1", "D\\DSM_M.OPT", "1501", None),
            (None, "stranger", "dsm_y.opt", None, None),
        ],
    )


def test_host_with_two_servers_counts_as_split_for_both(spark, make_export):
    def make_host(device_id, *bodies, file_name="dsm.opt"):
        files = [
            {"file_path": f"C:\\tsm\\{file_name}", "body": body} for body in bodies
        ]
        return {"device_id": device_id, "option_files": files}

    default_body = "tcpport\t1500 \r\nTCPSERVERADDRESS Alpha"
    hosts = [
        make_host(1, default_body, default_body, "TCPServerAddr beta"),
        make_host(2, default_body, "TCPPORT 1"),
    ]
    source = make_export(
        devices=[*hosts, make_host(3, default_body, file_name="other.opt")]
    )
    assert_rows_equal(
        backup_server_load(spark, source),
        [("alpha", "1500", 3, 2, 1), ("beta", None, 1, 1, 1)],
    )
