"""I/O for input tables, stored tables, NDJSON, JDBC and the shared scratch directory."""
