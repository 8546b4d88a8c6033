"""Models that are trained and applied with Spark."""
