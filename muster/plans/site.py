"""Site-specific defaults, which can be overridden through job arguments."""

from datetime import datetime

from muster.operators.patching import RoleRule

# Snapshot time of the export and end time of its change feed.
EXPORT_TIME = datetime(2024, 1, 30, 12, 30)
FEED_END_TIME = datetime(2024, 2, 6, 12, 30)

# IDs of the collections that contain all servers and all workstations.
SERVERS = "FLT00002"
WORKSTATIONS = "FLT00003"

LOCALE = "de-DE"

# Rules for assigning roles to devices other than domain controllers. The first match wins.
ROLE_RULES = (
    RoleRule("corp", "distinguished_name", "DC=corp,DC=example"),
    RoleRule("plant", "domain_name", "plant"),
)


def device_classes(servers: str, workstations: str) -> dict[str, str]:
    """Map each device class's report label to its collection ID."""
    return {"Servers": servers, "Workstations": workstations}
