WITH lines AS (
    SELECT s.*, (
        SELECT min(promised_delivery_date) FROM order_item i
        WHERE i.order_id = s.order_id AND i.line_number = s.line_number
    ) AS promise
    FROM (SELECT DISTINCT * FROM shipment_item) s WHERE actual_ship_timestamp IS NOT NULL
)
SELECT strftime(actual_ship_timestamp, '%Y-%m') AS year_month, carrier_name, transportation_mode,
    count(*) AS shipped_lines, count(*) FILTER (actual_ship_timestamp <= promise) AS shipped_in_time,
    count(actual_arrival_timestamp) AS arrived_lines,
    count(*) FILTER (actual_arrival_timestamp <= promise) AS arrived_in_time,
    round(1e6 * shipped_in_time / shipped_lines) / 1e6 AS on_time_shipping_rate,
    round(1e6 * arrived_in_time / nullif(arrived_lines, 0)) / 1e6 AS on_time_arrival_rate
FROM lines WHERE promise IS NOT NULL GROUP BY 1, 2, 3
