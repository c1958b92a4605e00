WITH lines AS (
    SELECT strftime(order_timestamp, '%Y-%m') AS year_month, order_id, line_number, product_id,
        coalesce(sum(quantity), 0) AS ordered, min(promised_delivery_date) AS promise
    FROM order_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
    WHERE order_timestamp IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3, 4
), judged AS (
    SELECT l.*, ordered <= (
        SELECT sum(coalesce(s.quantity, 0)) FROM shipment_item s
        WHERE s.order_id = l.order_id AND s.line_number = l.line_number
            AND s.product_id = l.product_id AND s.actual_ship_timestamp <= l.promise
    ) AS on_time
    FROM lines l
)
SELECT year_month, product_id, product_name, count(*) AS orders_received,
    count(*) FILTER (on_time) AS orders_shipped,
    round(1e6 * orders_shipped / orders_received) / 1e6 AS on_time_delivery_rate
FROM judged LEFT JOIN item_master USING (product_id) GROUP BY 1, 2, 3
