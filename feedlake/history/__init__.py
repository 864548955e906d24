"""Change tracking between consecutive releases of the listing."""
