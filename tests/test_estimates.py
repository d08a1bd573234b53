"""Tests that sketch-based estimates match exact results within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from muster.operators import downloads, overlap, status_log
from muster.plans.clients import approx_collection_overlap
from muster.plans.clients_sql import EXACT_COLLECTION_OVERLAP
from muster.plans.content import approx_active_clients
from muster.plans.content_sql import EXACT_ACTIVE_CLIENTS
from muster.plans.status_log import approx_noisy_machines
from muster.plans.status_log_sql import MESSAGES_PER_MACHINE
from muster.storage.tables import StoredTable
from tests.support.results import assert_rows_equal, fetch_sql_rows


@pytest.fixture(params=["large_sample", "messy", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_client_estimates_are_within_five_percent(spark, source, tmp_path):
    exact_counts = {
        row[:3]: row[3] for row in fetch_sql_rows(source, EXACT_ACTIVE_CLIENTS)
    }
    rows = approx_active_clients(spark, source, output=str(tmp_path)).collect()

    assert sorted(map(str, exact_counts)) == sorted(str(row[:3]) for row in rows)
    for row in rows:
        assert row.approx_devices == pytest.approx(
            exact_counts[row[:3]], rel=0.05, abs=2
        )
    sketches_df = StoredTable(spark, str(tmp_path)).read()
    assert sketches_df.where(F.length("devices") > 17_000).isEmpty()


def test_noisy_machine_estimates_are_within_error_bounds(spark, source):
    exact_counts = dict(fetch_sql_rows(source, MESSAGES_PER_MACHINE))
    n_messages = sum(exact_counts.values())
    estimates = dict(approx_noisy_machines(spark, source).collect())

    assert {
        name for name in exact_counts if exact_counts[name] >= 0.004 * n_messages
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.002 * n_messages
        assert abs(estimate - exact_counts[name]) <= math.ceil(0.001 * n_messages)


def test_collection_overlap_estimates_are_within_error_bounds(spark, source):
    exact_overlaps = {
        row[:4]: row[4] for row in fetch_sql_rows(source, EXACT_COLLECTION_OVERLAP)
    }
    estimates = {
        row[:4]: row[4] for row in approx_collection_overlap(spark, source).collect()
    }

    assert {pair for pair in exact_overlaps if exact_overlaps[pair] >= 0.2} <= set(
        estimates
    )
    for pair, estimate in estimates.items():
        assert exact_overlaps[pair] >= 0.1
        assert estimate == pytest.approx(exact_overlaps[pair], abs=0.05)


def test_estimates_overlap_when_collections_exceed_sketch_size(spark):
    id_ranges = {"a": (0, 200_000), "b": (100_000, 300_000), "c": (290_000, 400_000)}
    memberships_df = spark.range(400_000).select(
        F.col("id").alias("device_id"),
        F.explode(
            F.array(
                *(
                    F.when(F.col("id").between(*bounds), name)
                    for name, bounds in id_ranges.items()
                )
            )
        ).alias("collection_id"),
    )
    (pair,) = overlap.estimate_collection_overlap(memberships_df.dropna()).collect()

    assert pair[:4] == ("a", "b", 200_001, 200_001)
    assert pair.approx_overlap == pytest.approx(1 / 3, abs=0.02)


def test_finds_noisy_machine_when_cardinality_exceeds_sketch_size(spark):
    machine_col = F.when(F.col("id") % 200 == 0, "LOUD ").otherwise(
        F.col("id").cast("string")
    )
    log_df = spark.range(600_000, numPartitions=5).select(machine_col.alias("machine"))
    (heavy_hitter,) = status_log.find_noisy_machines(log_df).collect()

    assert heavy_hitter.machine == "loud"
    assert heavy_hitter.approx_messages == pytest.approx(3_000, abs=600)


def test_total_deduplicates_devices_across_boundary_groups_and_weeks(spark):
    downloads_df = spark.sql(
        """SELECT 1L AS device_id, boundary_group, CAST(day AS TIMESTAMP_NTZ) AS started_at
        FROM VALUES ('a', '2024-01-07'), ('b', '2024-01-08') AS visits (boundary_group, day)"""
    )
    estimates_df = downloads.estimate_active_clients(
        downloads.build_daily_device_sketches(downloads_df)
    )
    assert_rows_equal(
        estimates_df.groupBy("grain").sum("approx_devices"),
        [("group_week", 2), ("group", 2), ("week", 2), ("total", 1)],
    )
