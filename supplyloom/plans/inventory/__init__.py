"""Vehicle inventory jobs."""
