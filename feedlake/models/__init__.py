"""Models that are trained on the current release and used to score it."""
