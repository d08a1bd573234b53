"""Tests that the models outperform simple baselines on held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from muster.models.demand import forecast_demand
from muster.operators.status_log import ERROR_SEVERITY
from muster.plans.content import download_demand_forecast
from muster.plans.content_sql import DAILY_DEMAND
from muster.plans.health import client_health_segments
from muster.plans.health_sql import CLIENT_HEALTH_FEATURES
from muster.plans.status_log import component_error_anomalies
from muster.storage.tables import StoredTable
from tests.support.exports import before_export, create_df
from tests.support.results import assert_matches_sql, assert_rows_equal, fetch_sql_rows

FIRST_DAY = date(2024, 1, 23)


def test_segments_explain_most_of_the_variance(spark, sample, tmp_path):
    segments_df = client_health_segments(spark, sample, output=str(tmp_path))
    assert_matches_sql(segments_df.drop("segment"), sample, CLIENT_HEALTH_FEATURES)

    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(segments_pdf.drop(columns=["device_id", "segment"]))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        segments_pdf.segment
    ).transform("mean")
    assert (residuals**2).sum().sum() <= 0.45 * (scaled_features**2).sum().sum()

    centroids = StoredTable(spark, str(tmp_path)).read().collect()
    assert sorted(row.segment for row in centroids) == list(range(6))
    for row in centroids:
        cluster = scaled_features[segments_pdf.segment == row.segment]
        assert (row.n_clients, row.centre) == (
            len(cluster),
            pytest.approx(list(cluster.mean())),
        )


@pytest.mark.parametrize("ages", [[], [3], [3, 3, 3], [3, 3, 200]])
def test_segmentation_handles_fewer_points_than_segments(spark, make_export, ages):
    devices = [
        {
            "device_id": device_id,
            "is_client": True,
            "hardware_scan_at": before_export(days=age),
        }
        for device_id, age in enumerate(ages)
    ]
    rows = client_health_segments(spark, make_export(devices=devices)).collect()
    assert len(rows) == len(ages)
    assert len({row.segment for row in rows}) == len(set(ages))


def test_segment_features_match_sql_on_messy_data(spark, messy):
    features_df = client_health_segments(spark, messy).drop("segment")
    assert_matches_sql(features_df, messy, CLIENT_HEALTH_FEATURES)


@pytest.mark.parametrize("export", ["large_sample", "messy", "empty"])
def test_forecast_covers_known_boundary_groups_and_beats_mean_baseline(
    spark, request, export
):
    source = request.getfixturevalue(export)
    daily_bytes = {row[:2]: row[2] for row in fetch_sql_rows(source, DAILY_DEMAND)}
    means = {}
    for (group, day), total_bytes in daily_bytes.items():
        if FIRST_DAY - timedelta(28) <= day < FIRST_DAY:
            means[group] = means.get(group, 0) + total_bytes / 28

    rows = download_demand_forecast(spark, source).collect()

    week = [FIRST_DAY + timedelta(offset) for offset in range(7)]
    expected = [
        (group, day, daily_bytes.get((group, day), 0))
        for group in means
        for day in week
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.forecast_bytes < float("inf") for row in rows)
    if export == "large_sample":
        forecast_error = sum(abs(row.forecast_bytes - row.actual_bytes) for row in rows)
        assert forecast_error <= 0.95 * sum(
            abs(means[row[0]] - row.actual_bytes) for row in rows
        )


def test_forecast_repeats_weekly_pattern_and_ignores_data_outside_training_window(
    spark,
):
    train_rows = [
        ("a", FIRST_DAY - timedelta(lag), 100 * (-lag % 7 + 1)) for lag in range(1, 29)
    ]
    excluded_days = (FIRST_DAY, FIRST_DAY - timedelta(29))
    excluded_rows = [(group, day, 10**9) for group in "ab" for day in excluded_days]
    schema = "boundary_group string, download_date date, total_bytes bigint"
    forecast_df = forecast_demand(
        create_df(spark, schema, train_rows + excluded_rows), FIRST_DAY
    )
    expected = [
        (FIRST_DAY + timedelta(offset), 100.0 * (offset + 1)) for offset in range(7)
    ]
    assert_rows_equal(forecast_df, expected, "download_date forecast_bytes")


@pytest.mark.parametrize(
    ("n_hours", "busy_rate", "planted"),
    [
        (
            240,
            30,
            [
                ("busy", 50, 90),
                ("busy", 120, 0),
                ("quiet", 30, 900),
                ("quiet", 200, 25),
            ],
        ),
        (
            240,
            30,
            [("busy", hour, 0) for hour in [9, *range(60, 84), *range(192, 240)]],
        ),
        (200 * 24, 2, [("quiet", 1, 25)]),
    ],
    ids=[
        "spikes",
        "outages of 1, 24 and a final 48 hours",
        "one old spike in much noise",
    ],
)
def test_anomalies_match_injected_spikes_and_drops(
    spark, make_export, n_hours, busy_rate, planted
):
    rng = np.random.default_rng(0)
    start = datetime(2024, 1, 30) - timedelta(hours=n_hours)
    counts = {
        "busy": rng.poisson(busy_rate, n_hours),
        "quiet": rng.poisson(0.2, n_hours),
        "unregistered": rng.poisson(0.2, n_hours),
    }
    for component, hour, n in [
        *planted,
        ("unregistered", 7, 50),
        ("unregistered", -1, 1),
    ]:
        counts[component][hour] = n
    server = {"site_code": "P01", "machine": "srv"}
    errors = [
        {
            **server,
            "component": component,
            "logged_at": start + timedelta(hours=hour, seconds=n),
        }
        for component, hourly_counts in counts.items()
        for hour, count in enumerate(hourly_counts)
        for n in range(count)
    ]
    log = [
        {**row, "record_id": n, "severity": ERROR_SEVERITY}
        for n, row in enumerate(errors)
    ]
    source = make_export(
        status_messages=log + log[:1] * 500,
        site_systems=[
            {**server, "server_path": "srv", "components": ["BUSY", "quiet", None]}
        ],
    )
    assert_rows_equal(
        component_error_anomalies(spark, source),
        [
            (component, start + timedelta(hours=hour), n, "spike" if n else "drop")
            for component, hour, n in planted
        ],
        "component hour_start n_errors kind",
    )


def test_anomaly_detection_handles_messy_and_empty_data(spark, messy, empty):
    assert all(
        row.n_errors >= 4 for row in component_error_anomalies(spark, messy).collect()
    )
    assert component_error_anomalies(spark, empty).isEmpty()
