WITH sizes AS (
    SELECT count(line_number) AS lines_per_order, coalesce(sum(quantity), 0) AS ordered
    FROM (SELECT DISTINCT order_id FROM order_header) LEFT JOIN order_item USING (order_id)
    GROUP BY order_id
)
SELECT lines_per_order, count(*) AS order_count, sum(ordered) AS units,
    units::DOUBLE / nullif(sum(lines_per_order), 0) AS units_per_line
FROM sizes GROUP BY 1
