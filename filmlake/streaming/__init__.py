"""Streaming jobs that incrementally update stored tables from the call and request logs."""
