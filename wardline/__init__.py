"""Wardline: threat detection over network logs, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
