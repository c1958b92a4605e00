"""Jobs that build the monthly KPI tables of the gold layer."""
