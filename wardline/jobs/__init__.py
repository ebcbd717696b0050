"""Batch jobs that write to tables or topics."""
