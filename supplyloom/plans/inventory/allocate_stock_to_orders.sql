WITH lines AS (
    SELECT order_id, line_number, product_id, location_id,
        min(promised_delivery_date) AS promised_delivery_date, coalesce(sum(quantity), 0) AS ordered
    FROM order_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
    WHERE product_id IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL
), sent AS (
    SELECT order_id, line_number, product_id, sum(quantity) AS shipped FROM shipment_item GROUP BY ALL
), newest AS (
    SELECT product_id, location_id,
        if(inventory_status = 'available' AND inventory_quantity > 0, inventory_quantity, 0) AS stock
    FROM inventory_record
    WHERE record_type = 'current' AND last_updated_timestamp IS NOT NULL AND inventory_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, location_id
        ORDER BY last_updated_timestamp DESC, inventory_quantity DESC, inventory_status NULLS LAST) = 1
), waiting AS (
    SELECT *, ordered - coalesce(shipped, 0) AS open_quantity
    FROM lines LEFT JOIN sent USING (order_id, line_number, product_id) WHERE open_quantity > 0
), queued AS (
    SELECT *, coalesce(stock, 0) AS there, sum(open_quantity) OVER (PARTITION BY product_id, location_id
        ORDER BY promised_delivery_date NULLS LAST, order_id, line_number) AS wanted
    FROM waiting LEFT JOIN newest USING (product_id, location_id)
)
SELECT order_id, line_number, product_id, location_id, promised_delivery_date, open_quantity,
    least(wanted, there) - least(wanted - open_quantity, there) AS allocated,
    open_quantity - allocated AS backordered
FROM queued
