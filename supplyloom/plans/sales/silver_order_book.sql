WITH orders AS (
    SELECT DISTINCT nullif(trim(order_id, ' '), '') AS order_id, order_timestamp,
        nullif(trim(location_id, ' '), '') AS location_id,
        nullif(trim(customer_id, ' '), '') AS customer_id
    FROM order_header
), lines AS (
    SELECT nullif(trim(order_id, ' '), '') AS order_id,
        count(DISTINCT nullif(trim(line_number, ' '), '')) AS n, sum(quantity) AS quantity,
        min(promised_delivery_date) AS first_promise
    FROM order_item GROUP BY 1
), sent AS (
    SELECT nullif(trim(order_id, ' '), '') AS order_id,
        count(DISTINCT nullif(trim(shipment_id, ' '), '')) AS n, sum(quantity) AS quantity,
        max(actual_ship_timestamp) AS last_departure
    FROM shipment_item GROUP BY 1
)
SELECT orders.*, coalesce(lines.n, 0) AS lines, coalesce(sent.n, 0) AS shipments,
    coalesce(lines.quantity, 0) AS ordered, coalesce(sent.quantity, 0) AS shipped,
    first_promise, last_departure
FROM orders LEFT JOIN lines USING (order_id) LEFT JOIN sent USING (order_id)
