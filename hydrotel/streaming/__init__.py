"""Structured Streaming jobs: archive ingest, day status, daily start/stop and fatigue results."""
