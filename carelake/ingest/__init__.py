"""Ingestion of raw feed rows: cleaning, data quality checks, merges and reconciliation."""
