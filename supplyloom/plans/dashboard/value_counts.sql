SELECT column_name, column_value, count(*) AS frequency,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM shipment_item UNPIVOT (column_value FOR column_name IN (
    shipment_id, order_id, line_number, product_id, carrier_name, transportation_mode, delivery_status,
    location_id, customer_id))
GROUP BY 1, 2
