"""Structured Streaming jobs: live windowed rollups, feed ingestion and sinks."""
