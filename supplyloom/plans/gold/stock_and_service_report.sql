WITH promises AS (
    SELECT order_id, line_number, min(promised_delivery_date) AS promise FROM order_item GROUP BY 1, 2
), entries AS (
    SELECT year_month, product_id, revenue AS sold FROM $order_lines_with_price WHERE revenue IS NOT NULL
    UNION ALL BY NAME SELECT year_month, product_id, worth FROM $valued_stock
    UNION ALL BY NAME SELECT strftime(actual_ship_timestamp, '%Y-%m') AS year_month, product_id,
        coalesce(actual_ship_timestamp <= promise, false) AS on_time
    FROM (SELECT DISTINCT * FROM shipment_item) LEFT JOIN promises USING (order_id, line_number)
)
SELECT year_month, product_id, round(coalesce(sum(sold), 0), 2) AS revenue,
    round(coalesce(sum(worth), 0), 2) AS inventory_value,
    coalesce(sum(worth), 0)::DOUBLE / nullif(sum(sold), 0)::DOUBLE AS stock_to_revenue,
    count(on_time) AS shipped_lines, count(*) FILTER (on_time) AS on_time_lines,
    on_time_lines / nullif(shipped_lines, 0) AS on_time_rate
FROM entries WHERE year_month IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
