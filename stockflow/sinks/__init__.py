"""Report storage: per-run snapshots and appends behind commit markers."""

from stockflow.sinks.store import ReportStore

__all__ = ["ReportStore"]
