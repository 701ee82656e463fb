"""Staging tables, their validation and backups, and the production refresh."""
