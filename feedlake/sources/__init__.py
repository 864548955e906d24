"""Readers: input tables, landing folders, ZIP archives and delimited text."""
