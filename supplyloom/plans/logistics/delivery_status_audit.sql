SELECT shipment_id, order_id, line_number, delivery_status AS stored_status,
    CASE WHEN actual_arrival_timestamp IS NULL THEN 'in_transit'
        WHEN actual_arrival_timestamp > min(promised_delivery_date) THEN 'delayed'
        WHEN actual_arrival_timestamp <= min(promised_delivery_date) THEN 'delivered'
    END AS expected_status
FROM shipment_item LEFT JOIN order_item USING (order_id, line_number)
GROUP BY shipment_id, order_id, line_number, delivery_status, actual_arrival_timestamp
HAVING expected_status IS NOT NULL AND expected_status IS DISTINCT FROM delivery_status
