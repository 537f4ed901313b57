"""I/O for source tables, text dumps, the table store and scratch space."""
