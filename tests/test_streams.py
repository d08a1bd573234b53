"""Test that streaming results match batch results regardless of ordering, batching, restarts and replays."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from muster import Export
from muster.operators.status_log import ERROR_SEVERITY
from muster.plans.registry import PLANS
from muster.sources.schemas import get_declared_schema
from muster.storage import tables
from muster.streaming import base
from muster.streaming.clients import ClientMetricsStream
from muster.streaming.downloads import DownloadVolumeStream
from muster.streaming.status_log import LogIngestStream
from tests.support.executions import executed_steps
from tests.support.exports import before_export, after_export, members, write_rows
from tests.support.messy import generate_messy_tables
from tests.support.results import SQL_STATEMENTS, assert_matches_sql, assert_rows_equal

STREAMED_TABLES = {
    "stream_compliance": "change_feed",
    "stream_repeated_failures": "change_feed",
    "stream_presence_uptime": "change_feed",
    "stream_client_metrics": "change_feed",
    "stream_status_log_ingest": "status_messages",
    "stream_component_errors": "status_messages",
    "stream_error_bursts": "status_messages",
    "stream_download_volume": "downloads",
}
PUBLISHED_TABLES = {
    "stream_presence_uptime": ("totals", ["device_id"]),
    "stream_error_bursts": ("bursts", ["machine", "component", "first_at"]),
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    """Limit shuffle partitions, since per-partition state store overhead dominates on small data."""
    configure("spark.sql.shuffle.partitions", "2")


def write_stream_input(source, table, rows):
    table_dir = Path(source) / f"{table}.parquet"
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    write_rows(file_path, table, rows)
    # Some transfers preserve the file's original modification time, however old.
    os.utime(file_path, (0, 0))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_matches_batch_after_out_of_order_input_and_restart(
    spark, make_export, tmp_path, monkeypatch, name
):
    table = STREAMED_TABLES[name]
    rows_by_table = generate_messy_tables(seed=2)
    source = make_export(**{**rows_by_table, table: rows_by_table[table][0::3]})
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)

    def run_stream():
        return PLANS[name](spark, source, output=str(tmp_path), files_per_batch=1)

    run_stream()
    write_stream_input(source, table, rows_by_table[table][1::3])
    write_stream_input(source, table, rows_by_table[table][2::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            tables.StoredTable, "append", fail_after(tables.StoredTable.append)
        )
        run_stream()
    assert assert_matches_sql(run_stream(), source, SQL_STATEMENTS[name]) > 0
    if name in PUBLISHED_TABLES:
        table_dir, key_columns = PUBLISHED_TABLES[name]
        stored_df = tables.KeyedTable(
            spark, f"{tmp_path}/{table_dir}", key_columns
        ).read()
        assert_matches_sql(stored_df, source, SQL_STATEMENTS[name])


def fail_after(method):
    def call_then_raise(*args, **kwargs):
        method(*args, **kwargs)
        raise OSError(
            "power cut after a table was written, before the batch was committed"
        )

    return call_then_raise


def test_late_change_retracts_alert(spark, make_export, tmp_path):
    def make_attempt(seq, hour, state_code):
        base_change = {
            "entity": "update",
            "device_id": 1,
            "update_id": 1,
            "is_deleted": False,
        }
        state = {"topic": 402, "state_code": state_code}
        return {
            **base_change,
            **state,
            "seq": seq,
            "changed_at": after_export(hours=hour),
        }

    def ingest_and_get_alerts(*rows):
        write_stream_input(source, "change_feed", rows)
        alerts_df = PLANS["stream_repeated_failures"](
            spark, source, output=str(tmp_path)
        )
        return alerts_df.select("n_failures", "closed_at")

    source = make_export(
        code_names=[{"code_key": "x", "topic": 402, "state_code": 6, "flag": 512}]
    )
    assert_rows_equal(
        ingest_and_get_alerts(
            make_attempt(1, 1, 6), make_attempt(2, 2, 6), make_attempt(3, 4, 6)
        ),
        [(3, None)],
    )
    assert_rows_equal(
        ingest_and_get_alerts(make_attempt(4, 5, 0)), [(3, after_export(hours=5))]
    )
    assert_rows_equal(ingest_and_get_alerts(make_attempt(5, 3, 0)), [])


def test_late_message_merges_two_small_bursts(spark, make_export, tmp_path):
    def ingest_and_get_bursts(*minutes):
        error = {"machine": "srv", "component": "sender", "severity": ERROR_SEVERITY}
        rows = [
            {**error, "record_id": n, "logged_at": before_export(minutes=n)}
            for n in minutes
        ]
        write_stream_input(source, "status_messages", rows)
        bursts_df = PLANS["stream_error_bursts"](spark, source, output=str(tmp_path))
        return bursts_df.select("first_at", "last_at", "n_messages")

    source = make_export()
    assert_rows_equal(ingest_and_get_bursts(0, 1, 31, 32), [])
    assert_rows_equal(
        ingest_and_get_bursts(16, 0), [(before_export(minutes=32), before_export(), 5)]
    )


def test_future_dated_change_is_deferred_until_run_time_passes_it(
    spark, make_export, tmp_path
):
    def make_presence_change(hour, is_online):
        change = {"seq": hour, "entity": "device", "device_id": 1, "is_deleted": False}
        return {
            **change,
            "changed_at": after_export(hours=hour),
            "device": {"is_online": is_online},
        }

    source = make_export(
        change_feed=[make_presence_change(1, True), make_presence_change(3, False)]
    )
    for hour, expected in [(0, []), (2, [(1, 3600, 0, 0)]), (9, [(1, 7200, 0, 1)])]:
        uptime_df = PLANS["stream_presence_uptime"](
            spark, source, output=str(tmp_path), run_time=after_export(hours=hour)
        )
        assert_rows_equal(uptime_df, expected)


def test_reads_new_file_with_old_modification_time(spark, make_export, tmp_path):
    download = {
        "download_id": 1,
        "download_type": 0,
        "boundary_group": "Lyon",
        "started_at": before_export(),
    }
    source = make_export(downloads=[download])
    PLANS["stream_download_volume"](spark, source, output=str(tmp_path))
    write_stream_input(source, "downloads", [download])

    volume_df = PLANS["stream_download_volume"](spark, source, output=str(tmp_path))
    assert_rows_equal(volume_df, [(2,)], "n_rows")


def test_ingested_log_is_partitioned_by_day_with_all_columns(
    spark, make_export, tmp_path
):
    message = dict(
        record_id=1, logged_at=before_export(), machine="PC", message_code=1, detail="d"
    )
    source = make_export(
        status_messages=[message, {**message, "record_id": 2, "machine": " "}]
    )
    job = LogIngestStream(spark, str(tmp_path))
    job.run(Export(spark, source).stream("status_messages"))

    (file_path,) = job.messages.read().inputFiles()
    assert "/log_date=2024-01-30/" in file_path
    assert job.messages.read().columns == [
        *get_declared_schema("status_messages").names,
        "log_date",
    ]
    assert_rows_equal(job.messages.read(), [(1, "d")], "record_id detail")
    assert_rows_equal(job.quarantine.read(), [(2, "no_machine")], "record_id outcome")


def test_follow_mode_stays_active_after_first_batch(spark, messy, tmp_path):
    job = DownloadVolumeStream(spark, str(tmp_path))
    query = job.start(Export(spark, messy).stream("downloads"), follow=True)
    try:
        deadline = time.monotonic() + 120
        while query.lastProgress is None and time.monotonic() < deadline:
            query.awaitTermination(1)
        assert query.isActive
        assert_matches_sql(job.read(), messy, SQL_STATEMENTS["stream_download_volume"])
    finally:
        query.stop()


def test_late_registered_component_includes_earlier_errors(
    spark, make_export, tmp_path
):
    server = {"site_code": "P01", "machine": "srv"}
    error = {**server, "component": "Sender ", "severity": ERROR_SEVERITY}
    source = make_export(
        status_messages=[
            {**error, "record_id": 1, "logged_at": before_export(minutes=31)}
        ]
    )
    assert PLANS["stream_component_errors"](
        spark, source, output=str(tmp_path)
    ).isEmpty()

    write_stream_input(
        source,
        "site_systems",
        [{**server, "server_path": "srv", "components": ["sender"]}],
    )
    write_stream_input(
        source,
        "status_messages",
        [{**error, "record_id": 2, "logged_at": before_export(minutes=30)}],
    )
    counts_df = PLANS["stream_component_errors"](spark, source, output=str(tmp_path))
    expected = {24.5: 1, 18.5: 2, 12.5: 2, 6.5: 2, 0.5: 1}
    assert_rows_equal(
        counts_df,
        [(before_export(hours=hours), n) for hours, n in expected.items()],
        "window_start n",
    )


def device_change(seq, device_id, is_deleted=False, **columns):
    change = {
        "seq": seq,
        "entity": "device",
        "device_id": device_id,
        "is_deleted": is_deleted,
    }
    return {**change, "changed_at": after_export(seconds=seq), "device": columns}


def test_client_metrics_reflect_changes_and_run_time(spark, make_export, tmp_path):
    online_fields = {
        "is_online": True,
        "is_on_internet": False,
        "is_client": True,
        "client_version": "5",
    }
    scanned_device = {
        "device_id": 3,
        "update_scan_at": before_export(),
        "scan_location": "CMG",
    }
    source = make_export(
        devices=[
            {"device_id": n, "device_name": "twin", **online_fields} for n in (1, 2)
        ]
        + [scanned_device],
        memberships=members("FLT00002", 1) + members("FLT00003", 9),
    )

    def get_metric_lines(hours):
        options = {"output": str(tmp_path), "run_time": after_export(hours=hours)}
        lines_df = PLANS["stream_client_metrics"](spark, source, **options)
        return {row.line for row in lines_df.where("family like 'c%'").collect()}

    format_clients_line = (
        "Clients CMG_Updates_Scan={},CMG_Clients=0,MP_Clients={}".format
    )
    assert get_metric_lines(1) == {
        format_clients_line(1, 1),
        "Servers,ClientVersion=5 Count=1",
    }
    changes = [
        device_change(1, 1, is_deleted=True),
        device_change(2, 9, device_name="new", **online_fields),
    ]
    write_stream_input(source, "change_feed", changes)
    assert get_metric_lines(1) == {
        format_clients_line(1, 2),
        "Workstations,ClientVersion=5 Count=1",
    }
    assert get_metric_lines(12) == {
        format_clients_line(0, 2),
        "Workstations,ClientVersion=5 Count=1",
    }


def test_client_metrics_are_published_while_feed_is_idle(
    spark, empty, tmp_path, monkeypatch
):
    monkeypatch.setattr(base, "POLL_SECONDS", 1)
    run_times = [after_export(minutes=2), after_export(minutes=1), after_export()]
    job = ClientMetricsStream(
        Export(spark, empty), str(tmp_path), {"Servers": "S"}, run_times.pop
    )
    with pytest.raises(IndexError):
        job.run(job.export.stream("change_feed"), follow=True)
    assert job.result.current().number == 3


def failed_install(seq, device_id):
    base_change = {
        "entity": "update",
        "device_id": device_id,
        "update_id": 1,
        "is_deleted": False,
    }
    return {
        **base_change,
        "seq": seq,
        "changed_at": after_export(),
        "status": 2,
        "topic": 402,
        "state_code": 6,
    }


def logged_error(record_id, machine):
    error = {
        "machine": f"pc{machine}",
        "component": "agent",
        "severity": ERROR_SEVERITY,
    }
    return {**error, "record_id": record_id, "logged_at": before_export()}


@pytest.mark.parametrize(
    ("name", "event"),
    [
        ("stream_compliance", failed_install),
        ("stream_repeated_failures", failed_install),
        ("stream_presence_uptime", device_change),
        ("stream_client_metrics", device_change),
        ("stream_error_bursts", logged_error),
    ],
)
def test_small_batch_avoids_full_state_scan(
    spark, make_export, tmp_path, monkeypatch, name, event
):
    monkeypatch.setattr(tables, "ROWS_PER_GROUP", 200)
    device_ids = range(20_000)
    update_group = {
        "item_kind": "group",
        "title": "all",
        "relations": [{"to_uid": "u", "relation_type": 1}],
    }
    source = make_export(
        devices=[{"device_id": n, "computer": {}, "os": {}} for n in device_ids],
        memberships=members("FLT00002", *device_ids),
        collections=[{"collection_id": "FLT00002", "profile": {"title_like": "all"}}],
        update_catalog=[
            {"item_id": 1, "item_uid": "u"},
            {"item_id": 2, "item_uid": "g", **update_group},
        ],
        code_names=[{"code_key": "x", "topic": 402, "state_code": 6, "flag": 512}],
        **{STREAMED_TABLES[name]: [event(n, n) for n in device_ids]},
    )
    PLANS[name](spark, source, output=str(tmp_path))
    write_stream_input(
        source,
        STREAMED_TABLES[name],
        [event(len(device_ids) + n, 5_000 * n) for n in range(3)],
    )

    original_process = base.StreamJob._process
    rows_read_per_batch = []

    def instrumented_process(job, batch_df, batch_id):
        with executed_steps(spark) as steps:
            original_process(job, batch_df, batch_id)
        rows_read_per_batch.append(sum(step.n_rows for step in steps))

    monkeypatch.setattr(base.StreamJob, "_process", instrumented_process)
    PLANS[name](spark, source, output=str(tmp_path))
    assert 0 < sum(rows_read_per_batch) < len(device_ids) / 4


def test_recovers_from_first_batch_failure_without_data_loss(
    spark, messy, tmp_path, monkeypatch
):
    plan = PLANS["stream_client_metrics"]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            tables.StoredTable, "append", fail_after(tables.StoredTable.append)
        )
        plan(spark, messy, output=str(tmp_path))
    lines_df = plan(spark, messy, output=str(tmp_path))
    assert_matches_sql(lines_df, messy, SQL_STATEMENTS["stream_client_metrics"])
