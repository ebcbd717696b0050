"""Spark ML models trained on log data."""
