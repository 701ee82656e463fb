"""Restartable pipelines that chain jobs from raw input to exported reports."""
