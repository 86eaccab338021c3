"""Spark jobs that turn reported home sales into model-ready features and price predictions."""

__version__ = "0.1.0"
