"""Production planning on Spark: merge sales orders, split them into lots and book work centers."""

from lotwise.session import build_session
from lotwise.sources.snapshot import Snapshot, read_snapshot

__all__ = ["Snapshot", "build_session", "read_snapshot"]
