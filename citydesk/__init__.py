"""Spark jobs that turn a city's open records and housing statistics into charts and maps."""

__version__ = "0.1.0"
