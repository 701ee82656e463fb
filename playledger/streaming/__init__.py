"""Structured Streaming jobs for incoming events and uploads."""
