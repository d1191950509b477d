"""Spark analytics for a network of bird listening stations."""

__version__ = "0.1.0"
