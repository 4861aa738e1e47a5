"""Readers: telemetry, building settings, result stores and relational tables."""
