-- All rows arrive together, so no alert is withdrawn and no line is too late.
WITH lines AS (
    SELECT order_id, line_number, min(promised_delivery_date) AS promised_delivery_date
    FROM order_item GROUP BY ALL
), departures AS (
    SELECT order_id, line_number, min(actual_ship_timestamp) AS first_left_at
    FROM shipment_item GROUP BY ALL
)
SELECT order_id, line_number, 'raised' AS notice, promised_delivery_date, first_left_at
FROM lines LEFT JOIN departures USING (order_id, line_number)
WHERE (first_left_at <= promised_delivery_date) IS NOT TRUE
    AND promised_delivery_date < (
        SELECT date_trunc('millisecond', max(actual_ship_timestamp)) - INTERVAL 1 DAY
        FROM shipment_item WHERE actual_ship_timestamp::DATE <= current_date + 1)
