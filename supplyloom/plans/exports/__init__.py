"""Jobs that export tables to external systems."""
