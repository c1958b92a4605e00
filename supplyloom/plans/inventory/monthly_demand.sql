SELECT product_id, location_id, strftime(order_timestamp, '%Y-%m') AS year_month,
    coalesce(sum(quantity), 0) AS demand
FROM order_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY 1, 2, 3
