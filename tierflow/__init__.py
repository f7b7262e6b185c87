"""Layered data-quality pipeline and sales analytics for a chain of shops, on open-source Spark."""

__version__ = "0.1.0"
