"""Data quality checks, profiling and reconciliation to catch bad data upstream of the marts."""
