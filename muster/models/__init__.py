"""Statistical models of the fleet, trained and applied on Spark."""
