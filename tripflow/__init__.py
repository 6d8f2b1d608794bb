"""Recurring prepare, train and score jobs for large tables, built on Spark."""

__version__ = "0.1.0"
