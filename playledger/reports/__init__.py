"""The five dashboard reports, their SQL names and their CSV export."""
