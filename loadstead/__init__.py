"""Spark jobs that load, validate and aggregate the reporting tables of a professional services firm."""

__version__ = "0.1.0"
