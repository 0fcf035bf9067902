"""Structured Streaming versions of the log service and the exporter."""
