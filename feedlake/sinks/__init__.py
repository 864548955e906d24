"""Sinks: warehouse tables, shared scratch space and exports."""
