SELECT order_id, order_lines, count(DISTINCT shipment_id) AS shipments,
    min(actual_ship_timestamp) AS first_shipped, max(actual_ship_timestamp) AS last_shipped
FROM (SELECT order_id, count(*) AS order_lines FROM order_item GROUP BY 1)
JOIN shipment_item USING (order_id) GROUP BY 1, 2 HAVING shipments > 1
