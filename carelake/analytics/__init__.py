"""Exact analytical queries over the stored tables, beyond the dashboard reports."""
