"""Tests for the command-line interface."""

from datetime import datetime, timedelta

import pytest

from muster import cli
from muster.plans.registry import PLANS
from muster.storage.tables import StoredTable
from tests.support.exports import members
from tests.support.results import assert_rows_equal


def test_every_plan_has_help(capsys):
    parser = cli.build_parser()
    for name in PLANS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_options_are_parsed_by_type():
    def parse(plan, *options):
        return cli.build_parser().parse_args([plan, "in", "--output", "out", *options])

    refresh_args = parse("compliance_snapshot_refresh", "--labels", "a", "b")
    assert refresh_args.labels == ["a", "b"]
    assert abs(refresh_args.run_time - datetime.now()) < timedelta(minutes=1)
    assert parse("metric_lines_export", "--tags", "Host=a=b").tags == {"Host": "a=b"}
    assert parse("stream_compliance", "--follow").follow
    with pytest.raises(SystemExit, match="2"):
        parse("metric_lines_export", "--tags", "Host")


def test_job_requires_output_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["deployment_report", "in"])
    assert "--output" in capsys.readouterr().err


def test_result_is_saved_and_printed(spark, make_export, tmp_path, capsys, monkeypatch):
    source = make_export(
        collections=[{"collection_id": "Lyon"}],
        memberships=members("Lyon", 1),
        devices=[{"device_id": 1, "assigned_at": datetime(2020, 5, 1, 8)}],
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--run-time",
        "2020-05-01T10:59",
        "--hours",
        "2",
        "--save",
        str(tmp_path),
    ]
    cli.main(["recent_installs", source, *options])

    assert "Lyon" in capsys.readouterr().out
    assert_rows_equal(StoredTable(spark, str(tmp_path)).read(), [("Lyon", 1)])
