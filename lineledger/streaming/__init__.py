"""Structured Streaming versions of the jobs, for telemetry and base rows that arrive continuously."""

from lineledger.streaming.jobs import (
    StreamRun,
    base_latest_stream,
    decoders_stream,
    history_upsert_stream,
    late_quarantine_stream,
    newest_rows,
    read_stream,
    router_activity_stream,
    routers_stream,
)
from lineledger.streaming.matches import service_month_routers, service_routers_stream

__all__ = [
    "StreamRun",
    "base_latest_stream",
    "decoders_stream",
    "history_upsert_stream",
    "late_quarantine_stream",
    "newest_rows",
    "read_stream",
    "router_activity_stream",
    "routers_stream",
    "service_month_routers",
    "service_routers_stream",
]
