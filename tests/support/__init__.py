"""Test data builders and pure-Python reference implementations for verifying the Spark jobs."""
