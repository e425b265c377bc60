"""Structured Streaming jobs: landed bronze files into silver, and the advisory feed into the store."""

from depradar.streaming.ingest import start_advisory_feed_stream, start_bronze_ingest

__all__ = ["start_advisory_feed_stream", "start_bronze_ingest"]
