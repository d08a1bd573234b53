"""Tests for reading exports and settings with schema enforcement."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from muster import Export
from muster.sources.schemas import (
    SCHEMAS,
    SchemaMismatchError,
    enforce_schema,
    get_declared_schema,
)
from muster.sources.settings import HEADER_TO_COLUMN, read_settings, write_settings
from tests.support.exports import create_df
from tests.support.results import assert_rows_equal

MEMBERSHIP = {
    "collection_id": ["A"],
    "device_id": [1],
    "member_name": ["pc"],
    "is_client_member": [True],
}


def load_memberships(spark, folder, columns):
    pq.write_table(pa.table(columns), folder / "memberships.parquet")
    return Export(spark, str(folder)).memberships


def test_schema_enforcement_upcasts_reorders_and_drops_extra_columns(spark, tmp_path):
    columns = {"extra": [0.5], **MEMBERSHIP, "device_id": pa.array([1], pa.int32())}
    memberships_df = load_memberships(spark, tmp_path, columns)
    assert memberships_df.schema == get_declared_schema("memberships")
    assert_rows_equal(memberships_df.where("device_id = 1"), [("A", 1, "pc", True)])


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    columns = {**MEMBERSHIP, "device_id": ["1"]}
    del columns["member_name"]
    message = "memberships.device_id is string, expected bigint; memberships.member_name is missing"
    with pytest.raises(SchemaMismatchError, match=message):
        load_memberships(spark, tmp_path, columns)


def test_detects_type_mismatch_in_array_of_structs(spark):
    users_df = create_df(
        spark, SCHEMAS["directory_users"].replace("boolean", "int"), []
    )
    with pytest.raises(SchemaMismatchError, match=r"device_links\[\].is_active is int"):
        enforce_schema(users_df, "directory_users")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="devices"):
        Export(spark, str(tmp_path)).devices.count()


def test_settings_round_trip_preserves_special_characters(spark, make_export, tmp_path):
    names = [
        'a,"b"',
        '"',
        "x\r\ny",
        "x\ry\n",
        " Équipe ",
        "\\",
        '\\"',
        "#note",
        "null",
        "\t",
        "",
    ]
    source = make_export(
        collections=[
            {
                "collection_id": f"#{n}",
                "metric_config": {"metric_name": name, "signatures": "TRUE"},
            }
            for n, name in enumerate(names)
        ]
    )
    write_settings(Export(spark, source).collections, str(tmp_path / "settings"))
    assert_rows_equal(
        read_settings(spark, str(tmp_path / "settings")),
        [
            (f"#{n}", None, name or None, False, False, True)
            for n, name in enumerate(names)
        ],
    )


def write_settings_file(folder: Path, text: str) -> str:
    (folder / "settings.csv").write_bytes(text.encode())
    return str(folder / "settings.csv")


def test_read_settings_handles_bom_and_crlf(spark, tmp_path):
    path = write_settings_file(
        tmp_path,
        f"\ufeff{','.join(HEADER_TO_COLUMN)}\r\nA,Servers,Hosts,True,,True\r\n",
    )
    assert_rows_equal(
        read_settings(spark, path), [("A", "Servers", "Hosts", True, False, True)]
    )


@pytest.mark.parametrize(
    "header",
    ["", ",".join(reversed(HEADER_TO_COLUMN)), ",".join([*HEADER_TO_COLUMN, "More"])],
)
def test_invalid_header_fails_fast(spark, tmp_path, header):
    with pytest.raises(SchemaMismatchError, match="header"):
        read_settings(spark, write_settings_file(tmp_path, f"{header}\n"))


def test_record_with_missing_fields_fails(spark, tmp_path):
    settings_df = read_settings(
        spark,
        write_settings_file(tmp_path, f"{','.join(HEADER_TO_COLUMN)}\nA,Servers\n"),
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        settings_df.collect()
