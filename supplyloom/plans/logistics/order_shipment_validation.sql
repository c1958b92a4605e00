WITH units (kind, fails) AS (
    SELECT 'coverage', order_id NOT IN (SELECT order_id FROM shipment_item)
    FROM (SELECT DISTINCT order_id FROM order_header)
    UNION ALL SELECT 'line_quantity', ordered <> shipped FROM $line_quantities
    UNION ALL SELECT 'product_quantity', ordered <> shipped FROM $product_quantities
    UNION ALL SELECT 'ship_after_order', min(shipment_timestamp) < min(order_timestamp)
    FROM shipment_item JOIN order_header USING (order_id) GROUP BY order_id, shipment_id
)
SELECT check_name, count(fails) AS checked, count(*) FILTER (fails) AS failed,
    (checked - failed) / nullif(checked, 0) AS pass_rate, failed = 0 AS passed
FROM (VALUES ('coverage'), ('line_quantity'), ('product_quantity'), ('ship_after_order'), ('overall'))
    checks (check_name)
LEFT JOIN units ON check_name IN (kind, 'overall') GROUP BY 1
