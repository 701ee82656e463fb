"""Gameplay telemetry on Spark: from game events and saved logs to sessions, tables and reports."""

__version__ = "0.1.0"
