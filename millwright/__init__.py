"""Spark jobs that turn maintenance and purchasing records into analysis-ready tables."""

__version__ = "0.1.0"
