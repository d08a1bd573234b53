"""Analytics for fleets of managed computers, built on PySpark."""

from muster.session import build_session
from muster.sources.export import Export

__all__ = ["Export", "build_session"]
