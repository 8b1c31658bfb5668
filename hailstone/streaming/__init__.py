"""Structured Streaming jobs that incrementally update stored tables.

Every `start_*` function takes streaming DataFrames and returns the running query. No watermarks are
set: records can arrive weeks late or be dated years in the future, and none may be dropped.
"""
