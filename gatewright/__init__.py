"""Gatewright: identity, access-control and login-audit data pipelines on Spark."""

from gatewright.database import Database
from gatewright.session import build_session
from gatewright.sources.inputs import read_input
from gatewright.sources.snapshots import latest_snapshot, publish, read_snapshot

__all__ = [
    "Database",
    "build_session",
    "latest_snapshot",
    "publish",
    "read_input",
    "read_snapshot",
]
