"""Validation, routing and ingestion of service request logs."""
