"""Client metrics maintained incrementally from device changes, without a full recompute.

The ``figure`` column identifies one series in the metric lines. Device counts are additive.
Distinct name counts use reference counting: the number of devices is tracked per name, and the
metric changes only when that number rises from zero or drops to zero.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.text import name_key
from muster.operators import census, clients, metric_lines

METRIC_KEY = ["family", "figure"]
METRIC_NAME_KEY = [*METRIC_KEY, "name"]


def facts(devices: DataFrame) -> DataFrame:
    """Compute the device count delta (``change``) per metric and name.

    Args:
        devices: Device rows with a ``classes`` array and a ``sign`` column: 1 to add the device,
            -1 to retract it.
    """

    def select_deltas(
        df: DataFrame, family: str, series_key: Column, name: Column
    ) -> DataFrame:
        columns = F.lit(family), series_key, name.cast("string"), "sign"
        return df.select(*columns).toDF(*METRIC_NAME_KEY, "sign")

    name = name_key("device_name")
    client_devices = devices.where("is_client").withColumn(
        "device_class", F.explode("classes")
    )
    os_devices = census.classify_os(devices.where(F.col("directory_os").isNotNull()))
    os_device_key = F.when(
        name.isNotNull(), F.to_json(F.array("os_name", "os_build", name))
    )
    gateway, intranet = map(
        devices.where, (clients.is_on_gateway(), clients.is_on_intranet())
    )
    delta_dfs = [
        select_deltas(
            client_devices,
            "client_versions",
            metric_lines.version_series_key(),
            F.lit(None),
        ),
        select_deltas(
            os_devices, "os_census", metric_lines.os_series_key(), os_device_key
        ),
        select_deltas(gateway, "connectivity", F.lit("gateway_clients"), name),
        select_deltas(intranet, "connectivity", F.lit("intranet_clients"), name),
    ]
    deltas = (
        reduce(DataFrame.union, delta_dfs)
        .groupBy(*METRIC_NAME_KEY)
        .agg(F.sum("sign").alias("change"))
    )
    return deltas.where(F.col("change") != 0)


def named(deltas: DataFrame, previous_counts: DataFrame | None = None) -> DataFrame:
    """Return the deltas for non-null names with their updated reference count (``n_holders``)."""
    name_deltas = deltas.dropna(subset="name")
    if previous_counts is None:
        return name_deltas.withColumn("n_holders", F.col("change"))
    ref_count = F.coalesce("n_holders", F.lit(0)) + F.col("change")
    return name_deltas.join(previous_counts, METRIC_NAME_KEY, "left").withColumn(
        "n_holders", ref_count
    )


def compute_updated_totals(
    deltas: DataFrame, name_counts: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Apply the deltas to each metric's previous ``n_devices`` and ``n_names`` totals."""
    ref_count = F.col("n_holders")
    distinct_delta = (ref_count > 0).cast("long") - (ref_count > F.col("change")).cast(
        "long"
    )
    count_dfs = [
        deltas.select(
            *METRIC_KEY, F.col("change").alias("n_devices"), F.lit(0).alias("n_names")
        ),
        name_counts.select(*METRIC_KEY, F.lit(0), distinct_delta),
        *([] if previous_totals is None else [previous_totals]),
    ]
    agg_exprs = (F.sum(column).alias(column) for column in ("n_devices", "n_names"))
    return reduce(DataFrame.union, count_dfs).groupBy(*METRIC_KEY).agg(*agg_exprs)


def gateway_scans(devices: DataFrame) -> DataFrame:
    """Compute the device count delta (``change``) per last gateway scan timestamp.

    The result is sorted by timestamp within each partition.
    """
    scans = devices.where(clients.is_gateway_scan()).groupBy("update_scan_at")
    deltas = scans.agg(F.sum("sign").alias("change")).where(F.col("change") != 0)
    return deltas.sortWithinPartitions("update_scan_at")
