-- Ordered and shipped units of every product of the orders that have a header.
SELECT p.*, (
    SELECT coalesce(sum(quantity), 0) FROM shipment_item s
    WHERE s.order_id = p.order_id AND s.product_id IS NOT DISTINCT FROM p.product_id
) AS shipped
FROM (
    SELECT order_id, product_id, coalesce(sum(quantity), 0) AS ordered
    FROM order_item WHERE order_id IN (SELECT order_id FROM order_header) GROUP BY 1, 2
) p
