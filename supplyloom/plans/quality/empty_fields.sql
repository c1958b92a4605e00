SELECT table_name, column_name, row_count, row_count - filled AS null_rows, blanks AS blank_rows,
    (filled - blanks) / nullif(row_count, 0) AS filled_share
FROM $column_profiles WHERE data_type = 'VARCHAR'
