"""Sales order and dealer jobs."""
