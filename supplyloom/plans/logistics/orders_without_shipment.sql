SELECT DISTINCT * FROM order_header WHERE order_id NOT IN (SELECT order_id FROM shipment_item)
