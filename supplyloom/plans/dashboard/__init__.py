"""Jobs that summarize any table for dashboards."""
