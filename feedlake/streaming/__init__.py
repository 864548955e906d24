"""Structured Streaming jobs that incrementally update warehouse tables as archives and lines arrive."""
