"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from muster.plans import (
    backup,
    changes,
    clients,
    compliance,
    content,
    dashboard,
    deployments,
    health,
    maintenance,
    metrics,
    status_log,
)

Plan = Callable[..., DataFrame]

MODULES = (
    compliance,
    changes,
    clients,
    health,
    status_log,
    content,
    deployments,
    maintenance,
    backup,
    metrics,
    dashboard,
)


def discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


PLANS = {
    name: plan for module in MODULES for name, plan in discover_plans(module).items()
}
