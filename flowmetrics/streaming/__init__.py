"""Structured Streaming: checkpointed ingest and live (incremental) metrics."""

from flowmetrics.streaming.ingest import (
    ingest_purchases,
    ingest_trips,
    pack_landed_files,
    purchase_stream,
    read_landing_stream,
    read_packed_stream,
    trip_stream,
)
from flowmetrics.streaming.publish import publish_version, read_published

__all__ = [
    "ingest_purchases",
    "ingest_trips",
    "pack_landed_files",
    "publish_version",
    "purchase_stream",
    "read_landing_stream",
    "read_packed_stream",
    "read_published",
    "trip_stream",
]
