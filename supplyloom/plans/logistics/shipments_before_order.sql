SELECT order_id, shipment_id, min(shipment_timestamp) AS shipment_timestamp, order_timestamp
FROM shipment_item s JOIN order_header USING (order_id)
WHERE s.shipment_timestamp < order_timestamp GROUP BY order_id, shipment_id, order_timestamp
