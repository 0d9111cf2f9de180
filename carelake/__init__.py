"""Ingestion, validation and reporting for hospital capacity and quality data on Apache Spark."""

__version__ = "0.1.0"
