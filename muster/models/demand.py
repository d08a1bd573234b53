"""Forecast daily download bytes per location.

A day's expected bytes are the location's weekly mean times the weekday's share of fleet-wide
bytes. A few large downloads can skew that mean far above a small location's typical day, so the
forecast scales it by the median ratio of actual to expected bytes on days of similar volume.
The median is used because it minimises the absolute error.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import total


def forecast_demand(
    daily: DataFrame, first_day: date, horizon_days: int = 7, training_weeks: int = 4
) -> DataFrame:
    """Forecast daily bytes starting at ``first_day``, training only on the full weeks before it.

    Args:
        daily: ``total_bytes`` per ``boundary_group`` and ``download_date``.
        first_day: First day to forecast.
        horizon_days: Number of days to forecast.
        training_weeks: Number of weeks of history to train on.

    Returns:
        ``forecast_bytes`` and ``actual_bytes`` for each location seen in training.
    """
    day = F.col("download_date")
    start = first_day - timedelta(weeks=training_weeks)
    end = first_day + timedelta(days=horizon_days - 1)
    is_training = day < first_day
    daily = daily.where(day.between(start, end))

    weekday_totals = [
        total("total_bytes", is_training & (F.weekday(day) == n)) for n in range(7)
    ]
    training_bytes = total("total_bytes", is_training)
    weekday_shares = daily.agg(
        F.array(
            *(
                F.try_divide(weekday_total, training_bytes)
                for weekday_total in weekday_totals
            )
        )
    ).scalar()

    expected = F.col("weekly_bytes") * F.get(weekday_shares, F.weekday(day))
    location_days = (
        daily.groupBy("boundary_group")
        .agg(
            (training_bytes / training_weeks).alias("weekly_bytes"),
            F.map_from_entries(F.collect_list(F.struct(day, "total_bytes"))).alias(
                "bytes_by_day"
            ),
        )
        .where(F.col("weekly_bytes") > 0)
        .withColumn("download_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .select(
            "boundary_group",
            day,
            F.coalesce(F.try_element_at("bytes_by_day", day), F.lit(0)).alias(
                "actual_bytes"
            ),
            expected.alias("expected_bytes"),
        )
        .withColumn("size_class", F.floor(F.log2("expected_bytes")))
    )

    # Rounding limits the distinct values the median buffers, and there are at most 64 size classes.
    ratio = F.round(F.try_divide("actual_bytes", "expected_bytes"), 2)
    median_ratios = (
        location_days.where(is_training & F.col("size_class").isNotNull())
        .groupBy("size_class")
        .agg(F.median(ratio).alias("ratio"))
        .agg(F.map_from_entries(F.collect_list(F.struct("size_class", "ratio"))))
        .scalar()
    )
    forecast = F.col("expected_bytes") * F.try_element_at(
        median_ratios, F.col("size_class")
    )
    return location_days.where(~is_training).select(
        "boundary_group",
        "download_date",
        "actual_bytes",
        F.coalesce(forecast, F.lit(0.0)).alias("forecast_bytes"),
    )
