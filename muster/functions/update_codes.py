"""Status, severity and state code definitions for software updates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.logic import decode, first_match, null_as_false

# Values of update_status.status.
STATUS_UNKNOWN = 0
STATUS_REQUIRED = 2
STATUS_INSTALLED = 3

# Values of update_catalog.severity, and their labels.
CRITICAL = 10
IMPORTANT = 8
SEVERITY_LABELS = {
    CRITICAL: "Critical",
    IMPORTANT: "Important",
    6: "Moderate",
    2: "Low",
}

# Bit flags in code_names.flag. All other bits indicate an in-progress state.
INSTALLED_FLAG = 1
DETECTION_UNKNOWN_FLAG = 2
RESTART_PENDING_FLAG = 16
FAILURE_FLAGS = 512 | 1024 | 2048

COMPLIANT = "Compliant"


def is_required() -> Column:
    """Return whether a status row marks the update as required on the device."""
    return F.col("status") == STATUS_REQUIRED


def is_installed() -> Column:
    """Return whether a status row marks the update as installed on the device."""
    return F.col("status") == STATUS_INSTALLED


def severity_label() -> Column:
    """Map a catalog row's severity code to its label."""
    return decode(F.col("severity"), SEVERITY_LABELS, "(Unknown)").alias(
        "severity_label"
    )


def has_any_flag(mask: Column, flags: int) -> Column:
    """Return whether any of ``flags`` is set in the bitmask, or false if the mask is null."""
    return null_as_false(mask.bitwiseAND(flags) != 0)


def compliance_status(mask: Column) -> Column:
    """Derive the compliance status from the bitwise OR of a device's state flags.

    The most severe state takes precedence. A null mask is treated as compliant, although it may
    only indicate missing data.
    """
    return first_match(
        [
            (has_any_flag(mask, FAILURE_FLAGS), "Failed"),
            (has_any_flag(mask, DETECTION_UNKNOWN_FLAG), "State Unknown"),
            (mask != INSTALLED_FLAG, "In Progress"),
        ],
        default=COMPLIANT,
    )
