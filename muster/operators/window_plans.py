"""Plan maintenance windows relative to Patch Tuesday, the second Tuesday of each month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import first_match
from muster.functions.times import add_minutes
from muster.operators.maintenance import WINDOW_COLUMNS, service_windows
from muster.operators.scoping import with_member_count

# Planned windows open at 00:30 and last five and a half hours.
START_MINUTE = 30
DURATION_MINUTES = 330

PLAN_FIELDS = ["plan_year", "first_month", "last_month", "offset_days", "offset_weeks"]


def _plan_validation_error() -> Column:
    """Return the first validation error for a collection's plan, or null if the plan is valid."""
    plan = F.col("window_plan")
    first_month = plan["first_month"]
    last_month = plan["last_month"]
    return first_match(
        [
            (plan.isNull(), "no plan"),
            *((plan[name].isNull(), f"{name} is missing") for name in PLAN_FIELDS),
            (
                ~plan["plan_year"].between(2000, 2099),
                "plan_year is not from 2000 to 2099",
            ),
            (
                ~(first_month.between(1, last_month) & (last_month <= 12)),
                "the months are no range within 1 to 12",
            ),
        ]
    )


def invalid_plans(collections: DataFrame) -> DataFrame:
    """Return the collection plans that fail validation, with the error in ``problem``."""
    return collections.where(
        F.col("window_plan").isNotNull() & _plan_validation_error().isNotNull()
    ).select(
        "collection_id",
        "collection_name",
        "window_plan.*",
        _plan_validation_error().alias("problem"),
    )


def generate_planned_windows(collections: DataFrame) -> DataFrame:
    """Generate one window per ``plan_month`` in range for each collection with a valid plan."""
    first_day = F.make_date("plan_year", "plan_month", F.lit(1))
    second_tuesday = F.next_day(F.date_add(first_day, 6), "Tuesday")
    window_date = F.date_add(
        second_tuesday, F.col("offset_days") + 7 * F.col("offset_weeks")
    )
    window_name = F.format_string(
        "MW.%s.Week%d", F.date_format(first_day, "MMMM"), "offset_weeks"
    )
    return (
        collections.where(_plan_validation_error().isNull())
        .select("collection_id", "window_plan.*")
        .withColumn("plan_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .where(F.col("plan_month").between(F.col("first_month"), F.col("last_month")))
        .select(
            "collection_id",
            "plan_month",
            window_name.alias("window_name"),
            F.lit(None).cast("string").alias("description"),
            add_minutes(window_date.cast("timestamp_ntz"), F.lit(START_MINUTE)).alias(
                "start_at"
            ),
            F.lit(DURATION_MINUTES).alias("duration_min"),
            F.lit(True).alias("is_enabled"),
            F.lit(True).alias("updates_only"),
        )
    )


def build_patch_calendar(collections: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the planned windows with their end times and affected device counts."""
    windows = generate_planned_windows(collections).select(
        "collection_id",
        "plan_month",
        "window_name",
        "start_at",
        add_minutes("start_at", "duration_min").alias("end_at"),
    )
    return with_member_count(windows, memberships)


def get_replaced_windows(collections: DataFrame) -> DataFrame:
    """Return the windows a reset removes: all existing windows of collections with a valid plan."""
    return service_windows(collections.where(_plan_validation_error().isNull()))


def reset_windows(collections: DataFrame) -> DataFrame:
    """Return planned windows for collections with a valid plan and existing windows for the rest."""
    retained_windows = service_windows(
        collections.where(_plan_validation_error().isNotNull())
    )
    columns = ["collection_id", *WINDOW_COLUMNS]
    return retained_windows.select(*columns).unionByName(
        generate_planned_windows(collections).select(*columns)
    )
