"""DataFrame transformations used to build the data lake layers."""
