"""Spark jobs for a film catalog, its user activity, a shop and a request log."""
