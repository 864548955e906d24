"""Test helpers: input builders, a pure-Python reference implementation of the loads, and row comparison."""
