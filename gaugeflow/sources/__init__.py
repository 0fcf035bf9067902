"""Readers for the raw log topic, the metric topic, the gauge snapshot and the farm rules."""
