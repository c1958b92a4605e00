WITH lines AS (
    SELECT order_id, line_number, min(promised_delivery_date) AS promised_delivery_date,
        coalesce(sum(quantity), 0) AS ordered
    FROM order_item GROUP BY ALL
), departures AS (
    SELECT order_id, line_number, quantity, actual_ship_timestamp AS left_at,
        sum(quantity) OVER (PARTITION BY order_id, line_number ORDER BY left_at) AS so_far
    FROM shipment_item WHERE left_at IS NOT NULL
)
SELECT order_id, line_number, promised_delivery_date, ordered,
    coalesce(sum(quantity) FILTER (left_at <= promised_delivery_date), 0) AS shipped_in_time,
    min(left_at) FILTER (left_at > promised_delivery_date AND so_far >= ordered) AS cleared_at
FROM lines LEFT JOIN departures USING (order_id, line_number)
WHERE ordered > 0 AND promised_delivery_date < (SELECT max(left_at) FROM departures)
GROUP BY 1, 2, 3, 4
HAVING ordered > shipped_in_time
