WITH wanted AS (
    SELECT order_id, line_number, coalesce(sum(quantity), 0) AS asked FROM order_item GROUP BY 1, 2
), moved AS (
    SELECT order_id, line_number, coalesce(sum(quantity), 0) AS sent FROM shipment_item GROUP BY 1, 2
)
SELECT order_id, line_number, coalesce(asked, 0) AS ordered, coalesce(sent, 0) AS shipped,
    CASE WHEN asked IS NULL THEN 'not_ordered' WHEN shipped = ordered THEN 'complete'
        WHEN shipped > ordered THEN 'over' WHEN sent IS NULL THEN 'open' ELSE 'partial' END AS fulfilment
FROM wanted FULL JOIN moved USING (order_id, line_number)
