"""Spark jobs that build datasets from the raw responses of a crystal-structure service."""

__version__ = "0.1.0"
