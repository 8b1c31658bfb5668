"""Taxi-trip and weather analytics on Spark: landing, loading, streaming, marts and models."""

__version__ = "0.1.0"
