"""Jobs that report on profit, cost structure and transport cost."""
