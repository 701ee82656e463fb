"""Readers and writers: input tables, saved files, stored tables, CSV and databases."""
