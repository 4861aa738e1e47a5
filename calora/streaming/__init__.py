"""Structured Streaming jobs that keep telemetry and indicators current as readings arrive."""
