"""Build, validate and summarize the film catalog."""
