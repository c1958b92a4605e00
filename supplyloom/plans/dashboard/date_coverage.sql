SELECT table_name, column_name, row_count, filled AS dated_rows,
    try_cast(left(lowest, 10) AS DATE) AS first_day, try_cast(left(highest, 10) AS DATE) AS last_day
FROM $column_profiles WHERE data_type IN ('DATE', 'TIMESTAMP')
