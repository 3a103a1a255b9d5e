"""Tabular analytics and machine learning as Spark jobs."""

__version__ = "0.1.0"
