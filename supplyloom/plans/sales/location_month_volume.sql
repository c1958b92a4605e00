SELECT location_id, strftime(order_timestamp, '%Y-%m') AS year_month,
    count(DISTINCT order_id) AS order_count, count(line_number) AS line_count,
    coalesce(sum(quantity), 0) AS units, line_count / order_count AS lines_per_order,
    units::DOUBLE / nullif(line_count, 0) AS units_per_line
FROM (SELECT DISTINCT * FROM order_header) LEFT JOIN order_item USING (order_id)
WHERE order_timestamp IS NOT NULL GROUP BY 1, 2
