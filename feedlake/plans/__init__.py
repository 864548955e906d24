"""Batch jobs that load the bronze, silver and gold tables."""
