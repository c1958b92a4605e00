SELECT table_name, year_month, len(content) AS row_count, control_total FROM $gold_months
