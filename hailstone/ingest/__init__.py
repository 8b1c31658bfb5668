"""Batch jobs that land raw trip and weather data and load it into persistent tables."""
