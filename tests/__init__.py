"""Tests for feedlake."""
