"""Sessionize raw game events and aggregate them into one record per play session."""
