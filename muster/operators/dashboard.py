"""Aggregation of report datasets into chart metrics for the operations dashboard."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.operators.distribution import OK
from muster.operators.health import EVALUATION_FAILED, with_health_indicators
from muster.operators.scoping import (
    filter_by_collections,
    join_member_devices,
    with_device_class,
)
from muster.storage.scratch import materialize

# Panels with one series per device class, mapped to their category column.
CLASS_PANELS = {
    "top_push_errors": "error_code",
    "failed_check_counts": "check_guid",
    "client_versions": "client_version",
}


def class_members(
    devices: DataFrame,
    memberships: DataFrame,
    classes: Mapping[str, str],
    run_time: datetime,
) -> DataFrame:
    """Materialize the members of each device class with only the columns the health panels need."""
    has_failed = F.col("last_evaluation") == EVALUATION_FAILED
    device_health = with_health_indicators(devices, run_time).select(
        *("device_id", "push", "is_client", "client_version", "client_type", "signs"),
        *(
            "last_evaluation",
            F.when(has_failed, F.col("health_results")).alias("health_results"),
        ),
    )
    members = join_member_devices(
        device_health, filter_by_collections(memberships, classes.values())
    )
    return materialize(members, "class-members")


def _unpivot_metrics(
    df: DataFrame, category: str, *series: tuple[Column | str, str]
) -> DataFrame:
    """Unpivot ``(series name, column)`` pairs into ``(category, series, n)`` rows."""
    points = (
        F.struct(F.lit(name).alias("series"), F.col(column).alias("n"))
        for name, column in series
    )
    return df.select(
        F.col(category).cast("string").alias("category"), F.inline(F.array(*points))
    )


def build_dashboard_metrics(
    datasets: Mapping[str, DataFrame], classes: Mapping[str, str]
) -> DataFrame:
    """Aggregate the datasets into one row per panel, series and category.

    Args:
        datasets: Input DataFrame for each panel, keyed by source report name.
        classes: Mapping from device class to collection id.
    """
    device_class = F.col("device_class")
    panels = {
        panel: _unpivot_metrics(
            with_device_class(datasets[panel], classes), category, (device_class, "n")
        )
        for panel, category in CLASS_PANELS.items()
    }
    panels["health_scorecard"] = _unpivot_metrics(
        datasets["health_scorecard"],
        "metric",
        *((name, name.lower()) for name in [*classes, "Total"]),
    )
    panels["component_errors"] = _unpivot_metrics(
        datasets["component_errors"], "component", ("Site", "n")
    )
    panels["distribution_breakdown"] = _unpivot_metrics(
        datasets["distribution_breakdown"],
        "status",
        ("Points", "n_points"),
        ("Not Installed", "not_installed"),
        ("Error", "n_errors"),
    ).where((F.col("series") == "Points") | ~F.col("category").eqNullSafe(OK))
    panels["update_group_summary"] = _unpivot_metrics(
        datasets["update_group_summary"],
        "collection_name",
        (F.concat(device_class, F.lit(" Unknown")), "n_unknown"),
        (F.concat(device_class, F.lit(" Compliant")), "n_compliant"),
        (F.concat(device_class, F.lit(" Not Compliant")), "n_not_compliant"),
    )
    panel_metrics = (
        df.withColumn("panel", F.lit(panel)) for panel, df in panels.items()
    )
    return (
        reduce(DataFrame.unionByName, panel_metrics)
        .groupBy("panel", "series", "category")
        .agg(F.sum("n").alias("n"))
    )
